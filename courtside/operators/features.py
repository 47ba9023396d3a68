"""The feature registry and training configurations.

A configuration names the features, the target, a classifier and its
parameters.  Features are typed by the registry: numeric ones are imputed
and scaled, categorical ones are one-hot encoded.  The model input always
lists numeric features first, then categorical ones, each in registry
order, whatever order the configuration gives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NUMERIC = "numeric"
CATEGORICAL = "categorical"

# The 20 registered features, in registry order, with their kinds.  The two
# seed numbers and the two home shares are categorical, the rest numeric.
FEATURE_REGISTRY: tuple[tuple[str, str], ...] = (
    ("team_a_seed_num", CATEGORICAL), ("team_b_seed_num", CATEGORICAL),
    ("score_mean_a", NUMERIC), ("score_mean_b", NUMERIC),
    ("score_std_a", NUMERIC), ("score_std_b", NUMERIC),
    ("score_min_a", NUMERIC), ("score_min_b", NUMERIC),
    ("score_max_a", NUMERIC), ("score_max_b", NUMERIC),
    ("diff_mean_a", NUMERIC), ("diff_mean_b", NUMERIC),
    ("diff_std_a", NUMERIC), ("diff_std_b", NUMERIC),
    ("diff_min_a", NUMERIC), ("diff_min_b", NUMERIC),
    ("diff_max_a", NUMERIC), ("diff_max_b", NUMERIC),
    ("is_home_mean_a", CATEGORICAL), ("is_home_mean_b", CATEGORICAL),
)
FEATURE_KINDS = dict(FEATURE_REGISTRY)

CLASSIFIERS = ("LogisticRegression", "RandomForestClassifier", "MLPClassifier")
TARGET = "result"

# The default experiment: both seed numbers and both scoring means, logistic regression, C = 1.
DEFAULT_CONFIG = {
    "features": ["team_a_seed_num", "team_b_seed_num", "score_mean_a", "score_mean_b"],
    "target": TARGET,
    "classifier": "LogisticRegression",
    "parameters": {"C": 1.0},
}

# Rules that make a configuration unusable for training.
BLOCKING_RULES = ("unknown_feature", "missing_classifier", "unknown_classifier", "bad_target",
                  "no_features")


def resolve_features(features: list[str], strict: bool = True) -> tuple[list[str], list[str]]:
    """Split configured names into (numeric, categorical), each in registry order.

    Repeats count once.  An unregistered name raises in strict mode and is
    left out otherwise.
    """
    unknown = [f for f in features if f not in FEATURE_KINDS]
    if unknown and strict:
        raise ValueError(f"unregistered features: {sorted(set(unknown))}")
    chosen = set(features)
    numeric = [n for n, k in FEATURE_REGISTRY if k == NUMERIC and n in chosen]
    categorical = [n for n, k in FEATURE_REGISTRY if k == CATEGORICAL and n in chosen]
    return numeric, categorical


def registry_frame(spark: SparkSession) -> DataFrame:
    """The registry as a 20-row table: (feature, kind, registry_index)."""
    rows = [(n, k, i) for i, (n, k) in enumerate(FEATURE_REGISTRY)]
    return spark.createDataFrame(rows, "feature string, kind string, registry_index int")


def experiment_features(experiments: DataFrame) -> DataFrame:
    """Each configuration's registered features as ordered model inputs.

    One row per experiment and distinct registered name: numeric names first,
    then categorical ones, each in registry order; ``position`` counts from 0.
    """
    reg = registry_frame(experiments.sparkSession)
    names = experiments.select("experiment_id", F.explode("features").alias("feature")).distinct()
    known = names.join(F.broadcast(reg), "feature")
    order = Window.partitionBy("experiment_id").orderBy(
        F.when(F.col("kind") == NUMERIC, 0).otherwise(1), "registry_index")
    return known.select(
        "experiment_id", (F.row_number().over(order) - 1).cast("int").alias("position"),
        "feature", "kind",
    )


def experiment_problems(experiments: DataFrame) -> DataFrame:
    """Configuration problems, one row per experiment, rule and detail.

    Rules: 'unknown_feature' and 'repeated_feature' (detail: the name),
    'missing_classifier', 'unknown_classifier' and 'bad_target' (detail: the
    value) and 'no_features' when no registered feature remains.
    """
    reg = registry_frame(experiments.sparkSession).select("feature", F.lit(True).alias("_known"))
    names = experiments.select("experiment_id", F.explode("features").alias("feature")) \
        .groupBy("experiment_id", "feature").agg(F.count(F.lit(1)).alias("_n")) \
        .join(F.broadcast(reg), "feature", "left")
    per_name = names.select(
        "experiment_id",
        F.explode(F.array_compact(F.array(
            F.when(F.col("_known").isNull(), F.lit("unknown_feature")),
            F.when(F.col("_n") > 1, F.lit("repeated_feature")),
        ))).alias("rule"),
        F.col("feature").alias("detail"),
    )
    n_known = names.groupBy("experiment_id").agg(F.count_if(F.col("_known")).alias("_k"))
    exp = experiments.join(n_known, "experiment_id", "left")
    c, t = F.col("classifier"), F.col("target")
    per_exp = exp.select(
        "experiment_id",
        F.inline(F.array_compact(F.array(
            F.when(c.isNull(), F.struct(F.lit("missing_classifier").alias("rule"),
                                        F.lit(None).cast("string").alias("detail"))),
            F.when(c.isNotNull() & ~c.isin(*CLASSIFIERS),
                   F.struct(F.lit("unknown_classifier").alias("rule"), c.alias("detail"))),
            F.when(~F.coalesce(t == TARGET, F.lit(False)),
                   F.struct(F.lit("bad_target").alias("rule"), t.alias("detail"))),
            F.when(F.coalesce(F.col("_k"), F.lit(0)) == 0,
                   F.struct(F.lit("no_features").alias("rule"),
                            F.lit(None).cast("string").alias("detail"))),
        ))),
    )
    return per_name.unionByName(per_exp)


EXPERIMENT_FEATURES_SQL = """
WITH reg AS (
  SELECT * FROM (VALUES {values}) r(feature, kind, registry_index)),
n AS (SELECT DISTINCT experiment_id, unnest(features) AS feature FROM experiments)
SELECT experiment_id,
  CAST(row_number() OVER (PARTITION BY experiment_id
       ORDER BY CASE WHEN kind = 'numeric' THEN 0 ELSE 1 END, registry_index) - 1 AS INTEGER)
    AS position,
  feature, kind
FROM n JOIN reg USING (feature)
""".format(values=", ".join(f"('{n}', '{k}', {i})" for i, (n, k) in enumerate(FEATURE_REGISTRY)))

VALIDATE_EXPERIMENTS_SQL = """
WITH reg AS (SELECT * FROM (VALUES {names}) r(feature)),
n AS (
  SELECT experiment_id, feature, count(*) AS c,
    feature IN (SELECT feature FROM reg) AS known
  FROM (SELECT experiment_id, unnest(features) AS feature FROM experiments)
  GROUP BY experiment_id, feature),
k AS (SELECT experiment_id, count(*) FILTER (WHERE known) AS k FROM n GROUP BY experiment_id)
SELECT experiment_id, 'unknown_feature' AS rule, feature AS detail FROM n WHERE NOT known
UNION ALL SELECT experiment_id, 'repeated_feature', feature FROM n WHERE c > 1
UNION ALL SELECT experiment_id, 'missing_classifier', NULL FROM experiments WHERE classifier IS NULL
UNION ALL SELECT experiment_id, 'unknown_classifier', classifier FROM experiments
  WHERE classifier NOT IN ({classifiers})
UNION ALL SELECT experiment_id, 'bad_target', target FROM experiments
  WHERE target IS NULL OR target <> 'result'
UNION ALL SELECT e.experiment_id, 'no_features', NULL FROM experiments e
  LEFT JOIN k USING (experiment_id) WHERE coalesce(k.k, 0) = 0
""".format(names=", ".join(f"('{n}')" for n, _ in FEATURE_REGISTRY),
           classifiers=", ".join(f"'{c}'" for c in CLASSIFIERS))
