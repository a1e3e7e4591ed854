"""Model registry: versions of fitted revenue models and their artifacts.

The registry is a table with one row per logged version (name, version, time,
degree, inputs, terms, coefficients, intercept, train and test R², comment).
A version's prediction is intercept + sum(coefficient * term) over inputs in
dollars, so scoring never needs the training code: the coefficients become a
generated Spark expression (or a SQL function) that runs inside whole-stage
code generation.

Loading a version collects its single registry row; everything else about the
registry is computed as DataFrame aggregates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlab.config import DEFAULT_TEST_THRESHOLD, DEFAULT_TRAIN_THRESHOLD
from spendlab.functions.columns import nan_to_null, passes_gate
from spendlab.ml.features import term_column
from spendlab.ml.regression import LinearModel, r2_columns, r2_from
from spendlab.sources.store import new_version_path, write_version

VERSION_KEYS = ["model_name", "version_name"]

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("version_name", T.StringType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("degree", T.IntegerType()),
        T.StructField("inputs", T.ArrayType(T.StringType())),
        T.StructField("terms", T.ArrayType(T.StringType())),
        T.StructField("coefficients", T.ArrayType(T.DoubleType())),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("train_r2", T.DoubleType()),
        T.StructField("test_r2", T.DoubleType()),
        T.StructField("comment", T.StringType()),
    ]
)

class ModelVersionNotFound(KeyError):
    pass


class ModelVersionExists(ValueError):
    pass


def distinct_versions(registry: DataFrame) -> DataFrame:
    """One row per (model_name, version_name); repeated log rows are copies."""
    return registry.dropDuplicates(VERSION_KEYS)


def model_from_row(row) -> LinearModel:
    return LinearModel(
        inputs=tuple(row["inputs"]),
        terms=tuple(row["terms"]),
        coefficients=tuple(float(c) for c in row["coefficients"]),
        intercept=float(row["intercept"]),
        degree=int(row["degree"]) if row["degree"] is not None else 2,
    )


def load_version(registry: DataFrame, model_name: str, version_name: str) -> LinearModel:
    """The model of one registered version (exact names; identical repeats count once)."""
    rows = (
        registry.where((F.col("model_name") == model_name) & (F.col("version_name") == version_name))
        .select("inputs", "terms", "coefficients", "intercept", "degree")
        .distinct()
        .limit(2)
        .collect()
    )
    if not rows:
        raise ModelVersionNotFound(f"{model_name} {version_name} is not registered")
    if len(rows) > 1:
        raise ValueError(f"{model_name} {version_name} is registered with different contents")
    return model_from_row(rows[0])


def budget_inputs(model: LinearModel, binding: Mapping[str, str], unit: float) -> dict[str, Column]:
    """Bind model inputs to budget columns by name, converting to dollars."""
    missing = [i for i in model.inputs if i not in binding]
    if missing:
        raise ValueError(f"no budget column for model inputs {missing}")
    return {i: F.col(binding[i]).cast("double") * F.lit(float(unit)) for i in model.inputs}


def quality_gate(
    registry: DataFrame,
    train_threshold: float = DEFAULT_TRAIN_THRESHOLD,
    test_threshold: float = DEFAULT_TEST_THRESHOLD,
    save: bool = True,
) -> DataFrame:
    """Per version: recorded scores and whether both pass (NULL and NaN fail)."""
    passes = passes_gate("train_r2", train_threshold) & passes_gate("test_r2", test_threshold)
    return distinct_versions(registry).select(
        *VERSION_KEYS, "train_r2", "test_r2", (passes & F.lit(bool(save))).alias("passes")
    )


def report_struct(
    train_r2: Column, test_r2: Column, saved: Column, train_threshold: float, test_threshold: float
) -> Column:
    """The training report, keys in their fixed order; NaN scores become JSON null."""
    return F.struct(
        nan_to_null(train_r2).alias("R2 score on Train"),
        F.lit(float(train_threshold)).alias("R2 threshold on Train"),
        nan_to_null(test_r2).alias("R2 score on Test"),
        F.lit(float(test_threshold)).alias("R2 threshold on Test"),
        saved.alias("Model saved"),
    )


def report_json_column(report: Column) -> Column:
    return F.to_json(report, {"ignoreNullFields": "false"})


def report_json(
    registry: DataFrame,
    train_threshold: float = DEFAULT_TRAIN_THRESHOLD,
    test_threshold: float = DEFAULT_TEST_THRESHOLD,
) -> DataFrame:
    """Training report of each version as JSON text."""
    gate = quality_gate(registry, train_threshold, test_threshold)
    saved = F.when(F.col("passes"), F.lit("True")).otherwise(F.lit("False"))
    report = report_struct(F.col("train_r2"), F.col("test_r2"), saved, train_threshold, test_threshold)
    return gate.select(*VERSION_KEYS, report_json_column(report).alias("report"))


def current_model_version(
    registry: DataFrame,
    train_threshold: float = DEFAULT_TRAIN_THRESHOLD,
    test_threshold: float = DEFAULT_TEST_THRESHOLD,
) -> DataFrame:
    """For each model, its latest passing version (ties: greatest version name)."""
    passing = registry.where(
        passes_gate("train_r2", train_threshold) & passes_gate("test_r2", test_threshold)
    )
    latest = F.max(F.struct("logged_at", "version_name")).alias("latest")
    return passing.groupBy("model_name").agg(latest).select(
        "model_name", F.col("latest.version_name").alias("version_name"),
        F.col("latest.logged_at").alias("logged_at"),
    )


def passing_versions(
    registry: DataFrame,
    model_name: str,
    train_threshold: float = DEFAULT_TRAIN_THRESHOLD,
    test_threshold: float = DEFAULT_TEST_THRESHOLD,
) -> DataFrame:
    """The versions of one model that pass the gate, repeated log rows once."""
    passes = passes_gate("train_r2", train_threshold) & passes_gate("test_r2", test_threshold)
    return distinct_versions(registry.where((F.col("model_name") == model_name) & passes))


def list_models(registry: DataFrame) -> DataFrame:
    """Per model: number of distinct versions and the latest one."""
    latest = F.max(F.struct("logged_at", "version_name")).alias("latest")
    return registry.groupBy("model_name").agg(
        F.countDistinct("version_name").alias("versions"), latest
    ).select(
        "model_name", "versions",
        F.col("latest.version_name").alias("latest_version"),
        F.col("latest.logged_at").alias("latest_logged_at"),
    )


def without_model(registry: DataFrame, model_name: str) -> DataFrame:
    """Registry rows of every other model, unchanged (exact name match)."""
    return registry.where(~F.col("model_name").eqNullSafe(F.lit(model_name)))


def registry_row(
    spark: SparkSession,
    model: LinearModel,
    model_name: str,
    version_name: str,
    train_r2: float | None,
    test_r2: float | None,
    comment: str | None,
) -> DataFrame:
    """A one-row registry frame for a newly fitted version, logged now."""
    row = (
        model_name, version_name, None, int(model.degree), list(model.inputs), list(model.terms),
        [float(c) for c in model.coefficients], float(model.intercept),
        None if train_r2 is None else float(train_r2),
        None if test_r2 is None else float(test_r2), comment,
    )
    df = spark.createDataFrame([row], REGISTRY_SCHEMA)
    return df.withColumn("logged_at", F.current_timestamp())


def version_exists(registry: DataFrame, model_name: str, version_name: str) -> bool:
    return bool(
        registry.where((F.col("model_name") == model_name) & (F.col("version_name") == version_name))
        .limit(1)
        .count()
    )


# ---------------------------------------------------------------- artifacts

_WRITTEN_THIS_RUN: set[str] = set()


def artifact_frame(spark: SparkSession, model: LinearModel) -> DataFrame:
    schema = T.StructType([f for f in REGISTRY_SCHEMA.fields if f.name in (
        "degree", "inputs", "terms", "coefficients", "intercept")])
    return spark.createDataFrame(
        [(int(model.degree), list(model.inputs), list(model.terms),
          [float(c) for c in model.coefficients], float(model.intercept))],
        schema,
    )


def save_model(spark: SparkSession, model: LinearModel, root: str, name: str = "revenue_model") -> str:
    """Write the model as the current artifact of ``name``, replacing the previous one."""
    path = write_version(artifact_frame(spark, model).coalesce(1), f"{root}/models", name, database="spendlab_models")
    _WRITTEN_THIS_RUN.add(path)
    return path


def save_version_artifact(spark: SparkSession, model: LinearModel, root: str, name: str, version: str) -> str:
    """Write a logged version's artifact to its own new folder."""
    path = new_version_path(f"{root}/models/{name}", version)
    artifact_frame(spark, model).write.parquet(path)
    _WRITTEN_THIS_RUN.add(path)
    return path


def load_model(spark: SparkSession, path: str) -> LinearModel:
    """Read a model artifact back from its folder."""
    rows = spark.read.parquet(path).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"{path} does not hold exactly one model")
    return model_from_row(rows[0])


def load_current_model(spark: SparkSession, name: str = "revenue_model") -> LinearModel:
    rows = spark.table(f"spendlab_models.{name}").limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"model {name} has no single current artifact")
    return model_from_row(rows[0])


def remove_artifacts_written(spark: SparkSession, root: str, name: str) -> list[str]:
    """Delete the artifact folders of ``name`` that this process wrote; return them.

    Artifacts written by other runs are left to the storage's retention policy.
    """
    prefixes = (f"{root}/models/{name}/",)
    removed = []
    for path in sorted(p for p in _WRITTEN_THIS_RUN if p.startswith(prefixes)):
        jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
        fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
        fs.delete(jpath, True)
        _WRITTEN_THIS_RUN.discard(path)
        removed.append(path)
    if removed and spark.catalog.tableExists(f"spendlab_models.{name}"):
        # Its files may be gone, so the catalog must not go on naming them.
        spark.sql(f"DROP TABLE spendlab_models.{name}")
    return removed


# ---------------------------------------------------------------- scoring

def register_sql_function(spark: SparkSession, model: LinearModel, function_name: str) -> str:
    """Register ``function_name(a, b, c, d) -> STRUCT<predicted_revenue DOUBLE>`` for SQL.

    Arguments are the model inputs in order, in dollars. The body is the
    model's polynomial, so Catalyst inlines it into the calling query.
    """
    args = [f"x{i}" for i in range(len(model.inputs))]
    params = ", ".join(f"{a} DOUBLE" for a in args)
    body = model.sql_expression(args)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {function_name}({params}) "
        f"RETURNS STRUCT<predicted_revenue: DOUBLE> "
        f"RETURN named_struct('predicted_revenue', {body})"
    )
    return function_name


def version_predictions(
    rows: DataFrame,
    registry: DataFrame,
    keys: Sequence[str] = ("year", "month"),
    label: str = "revenue",
) -> DataFrame:
    """Prediction of every registered version for every row, one output row per pair.

    The registry stays distributed: each version becomes one row per term
    (term, coefficient). Each input row becomes one row per distinct term with
    the term's value, a month-grain table that is broadcast; the two are joined
    on the term and summed per (version, row). Only the distinct term names,
    bounded by the number of monomials of the inputs, reach the driver.
    """
    versions = distinct_versions(registry)
    version_terms = versions.select(
        *VERSION_KEYS, "intercept",
        F.explode(F.arrays_zip(F.col("terms").alias("term"), F.col("coefficients").alias("coefficient"))).alias("_tc"),
    ).select(*VERSION_KEYS, "intercept", F.col("_tc.term").alias("term"), F.col("_tc.coefficient").alias("coefficient"))
    # One more term of value 0 keeps versions that have none but the intercept.
    constant = versions.select(*VERSION_KEYS, "intercept", F.lit("").alias("term"), F.lit(0.0).alias("coefficient"))
    names = sorted(r["term"] for r in version_terms.select("term").distinct().collect())
    version_terms = version_terms.unionByName(constant)
    inputs = sorted({f for t in names for f in t.split("*")})
    missing = [i for i in inputs if i not in rows.columns]
    if missing:
        raise ValueError(f"registered terms use inputs {missing} that the rows do not have")
    values = {i: F.col(i).cast("double") for i in inputs}
    per_term = F.array(*[F.struct(F.lit(t).alias("term"), term_column(t, values).alias("value")) for t in names],
                       F.struct(F.lit("").alias("term"), F.lit(0.0).alias("value")))
    row_terms = rows.select(*keys, F.col(label).cast("double").alias(label), F.explode(per_term).alias("_rt")).select(
        *keys, label, F.col("_rt.term").alias("term"), F.col("_rt.value").alias("value")
    )
    pairs = version_terms.join(F.broadcast(row_terms), "term")
    return pairs.groupBy(*VERSION_KEYS, *keys).agg(
        (F.first("intercept") + F.sum(F.col("coefficient") * F.col("value"))).alias("predicted_revenue"),
        F.first(label).alias(label),
    )


def prediction_by(version: Column, term_list: Sequence[str], inputs: Mapping[str, Column]) -> Column:
    """Prediction by the model that each row carries in ``version`` (terms, coefficients, intercept).

    ``term_list`` names every term that a version may use.
    """
    values = F.create_map(*(x for t in term_list for x in (F.lit(t), term_column(t, inputs)))) if term_list else F.lit(None)
    pairs = F.arrays_zip(version["terms"].alias("term"), version["coefficients"].alias("coefficient"))
    return F.aggregate(pairs, version["intercept"], lambda total, x: total + x["coefficient"] * values[x["term"]])


def score_registry(rows: DataFrame, registry: DataFrame, label: str = "revenue") -> DataFrame:
    """Rows used, R² and recorded test R² of every registered version over ``rows``."""
    preds = version_predictions(rows, registry, label=label)
    scored = preds.groupBy(*VERSION_KEYS).agg(*r2_columns(label, "predicted_revenue")).select(
        *VERSION_KEYS, F.col("rows").cast("bigint").alias("rows"), r2_from(F.col("sse"), F.col("sst")).alias("r2")
    )
    recorded = distinct_versions(registry).select(*VERSION_KEYS, F.col("test_r2").alias("recorded_test_r2"))
    return recorded.join(scored, VERSION_KEYS, "left").select(
        *VERSION_KEYS, F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("r2"), F.lit(float("nan"))).alias("r2"), "recorded_test_r2",
    )


def score_versions(
    rows: DataFrame,
    versions: Sequence[tuple[str, str, LinearModel, float | None]],
    label: str = "revenue",
) -> DataFrame:
    """R² and row count of a few named versions over the same rows, in one pass.

    For scoring every registered version use ``score_registry``, which keeps the
    registry distributed.
    """
    spark = rows.sparkSession
    if not versions:
        return spark.createDataFrame(
            [], "model_name string, version_name string, rows bigint, r2 double, recorded_test_r2 double"
        )
    preds = [m.prediction().alias(f"_p{i}") for i, (_, _, m, _) in enumerate(versions)]
    scored = rows.select(F.col(label).cast("double").alias("_y"), *preds)
    aggs = []
    for i in range(len(versions)):
        cols = r2_columns("_y", f"_p{i}")
        aggs += [c.alias(f"{name}{i}") for c, name in zip(cols, ("rows", "sse", "sst"))]
    structs = [
        F.struct(
            F.lit(name).alias("model_name"), F.lit(version).alias("version_name"),
            F.col(f"rows{i}").cast("bigint").alias("rows"),
            r2_from(F.col(f"sse{i}"), F.col(f"sst{i}")).alias("r2"),
            F.lit(recorded).cast("double").alias("recorded_test_r2"),
        )
        for i, (name, version, _, recorded) in enumerate(versions)
    ]
    return scored.agg(*aggs).select(F.inline(F.array(*structs)))


# Reference SQL (DuckDB dialect) over the source registry, used by the tests.
def _passes_sql(column: str, threshold: float = DEFAULT_TRAIN_THRESHOLD) -> str:
    from spendlab.operators.spend import sql_is_nan

    return f"coalesce({column} IS NOT NULL AND NOT {sql_is_nan(column)} AND {column} >= {threshold}, false)"


QUALITY_GATE_SQL = f"""
SELECT model_name, version_name, any_value(train_r2) AS train_r2, any_value(test_r2) AS test_r2,
       bool_and({_passes_sql("train_r2")} AND {_passes_sql("test_r2", DEFAULT_TEST_THRESHOLD)}) AS passes
FROM model_versions GROUP BY model_name, version_name
"""

CURRENT_MODEL_VERSION_SQL = f"""
SELECT model_name, arg_max(version_name, (logged_at, version_name)) AS version_name, max(logged_at) AS logged_at
FROM model_versions
WHERE {_passes_sql("train_r2")} AND {_passes_sql("test_r2", DEFAULT_TEST_THRESHOLD)}
GROUP BY model_name
"""

LIST_MODELS_SQL = """
SELECT model_name, count(DISTINCT version_name) AS versions,
       arg_max(version_name, (logged_at, version_name)) AS latest_version, max(logged_at) AS latest_logged_at
FROM model_versions GROUP BY model_name
"""

DELETE_MODEL_SQL = "SELECT * FROM model_versions WHERE model_name IS DISTINCT FROM 'mix_model'"
