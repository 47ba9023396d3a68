"""Feature preparation learned from training rows only.

Numeric features are filled with their training mean and scaled by the
*population* standard deviation of the filled values (a zero deviation
scales by 1).  Categorical features read a null as 0 and get one indicator
slot per training category, ascending; a category never seen in training
sets none of its feature's slots.  The fitted layout is a short list of
*slots* - the only statistics that reach the driver.  It is applied by one
MLlib pipeline, which also gives the feature matrix reports: categories are
looked up in an index and encoded as sparse vectors, so the plan grows with
the number of features, not of categories.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES_COL = "features"

SLOTS_SCHEMA = ("position int, feature string, category double, fill double, center double, "
                "scale double")


@dataclass(frozen=True)
class Slot:
    position: int
    feature: str
    category: float | None
    fill: float
    center: float | None
    scale: float | None
    # The category as Spark writes it, which is how the index knows it.
    label: str | None = None

    @property
    def numeric(self) -> bool:
        return self.category is None


def fit_slots(train: DataFrame, numeric: list[str], categorical: list[str]) -> list[Slot]:
    """Learn the slot layout from ``train`` in one aggregation.

    Numeric features contribute their mean, population variance and count;
    categorical ones their sorted set of filled values (as many as the
    feature has categories).  A numeric feature without any non-null
    training value is dropped.
    """
    aggs = [F.count(F.lit(1)).alias("__n")]
    for f in numeric:
        x = F.col(f).cast("double")
        aggs += [F.avg(x).alias(f"{f}__mean"), F.var_pop(x).alias(f"{f}__var"),
                 F.count(x).alias(f"{f}__k")]
    for f in categorical:
        filled = F.expr(_category_sql(f))
        aggs.append(F.sort_array(F.collect_set(F.struct(filled, filled.cast("string")))).alias(f"{f}__cats"))
    row = train.agg(*aggs).first()
    n = row["__n"]
    slots: list[Slot] = []
    for f in numeric:
        k = row[f"{f}__k"]
        if not k:
            continue
        mean = float(row[f"{f}__mean"])
        # Filled values add zero deviation, so the population variance of the
        # filled column is the non-null variance scaled by k / n.
        sd = (float(row[f"{f}__var"]) * k / n) ** 0.5
        slots.append(Slot(len(slots), f, None, mean, mean, sd if sd > 0 else 1.0))
    for f in categorical:
        for value, label in row[f"{f}__cats"]:
            slots.append(Slot(len(slots), f, value, 0.0, None, None, label))
    return slots


def slots_frame(spark: SparkSession, slots: list[Slot]) -> DataFrame:
    """The slot layout as a table: position, feature, category, fill, center, scale."""
    return spark.createDataFrame([astuple(s)[:-1] for s in slots], SLOTS_SCHEMA)


def feature_matrix(df: DataFrame, slots: list[Slot], key: str = "ID") -> DataFrame:
    """One row per input row and slot: (ID, position, value), zeros included."""
    vectors = PipelineModel(stages=preprocessing_stages(slots)).transform(df)
    return vectors.select(key, F.posexplode(vector_to_array(FEATURES_COL)).alias("position", "value")) \
        .withColumn("position", F.col("position").cast("int"))


def _sql_double(v: float) -> str:
    # repr() round-trips a double exactly and the D suffix keeps Spark from
    # reading the literal as a decimal.
    return f"{v!r}D"


def _category_sql(feature: str) -> str:
    # Adding zero turns a negative zero into the ordinary one.
    return f"coalesce(CAST(`{feature}` AS DOUBLE), 0.0D) + 0.0D"


def _scaled_sql(slot: Slot) -> str:
    return (f"(coalesce(CAST(`{slot.feature}` AS DOUBLE), {_sql_double(slot.fill)}) "
            f"- {_sql_double(slot.center)}) / {_sql_double(slot.scale)}")


def preprocessing_stages(slots: list[Slot]) -> list[Transformer]:
    """Pipeline stages that turn raw feature columns into the ``features`` vector.

    The fitted numbers are literals of a ``SQLTransformer`` and the categories
    labels of an index, so they are saved and reloaded with the model and need
    no custom stage.  The index keeps a last place for categories not seen in
    training, which the encoder drops: such a row sets none of the slots.
    """
    labels: dict[str, list[str]] = {}
    for s in slots:
        if not s.numeric:
            labels.setdefault(s.feature, []).append(s.label)
    scaled = {f"_scaled_{s.feature}": _scaled_sql(s) for s in slots if s.numeric}
    names = {kind: [f"_{kind}_{f}" for f in labels] for kind in ("category", "index", "encoded")}
    columns = {**scaled, **dict(zip(names["category"], map(_category_sql, labels)))}
    sql = ", ".join(f"{x} AS `{name}`" for name, x in columns.items())
    stages = [SQLTransformer(statement=f"SELECT *, {sql} FROM __THIS__")]
    if labels:
        indexes = [StringIndexerModel.from_labels(known, inputCol=column, outputCol=index, handleInvalid="keep")
                   for known, column, index in zip(labels.values(), names["category"], names["index"])]
        encoder = OneHotEncoder(inputCols=names["index"], outputCols=names["encoded"], dropLast=True)
        # The encoder reads the number of categories from the column's metadata, so no rows are needed.
        no_rows = SparkSession.active().createDataFrame([], ", ".join(f"`{c}` double" for c in names["category"]))
        stages += [*indexes, encoder.fit(PipelineModel(stages=indexes).transform(no_rows))]
    return [*stages, VectorAssembler(inputCols=[*scaled, *names["encoded"]], outputCol=FEATURES_COL)]
