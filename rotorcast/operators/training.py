"""Labelled training text and the two state forests (core and gateway).

Lines are ``<label> <tok> <tok> <x>:<speed> <x>:<voltage> <x>:<current>
<x>:<temp> <x>:<noise> <x>:<vibration>``. Parsing is positional and done with
column expressions; lines that fail are kept apart with a reason instead of
failing the job (``strict`` restores the fail-fast behaviour).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import IndexToString, RFormula, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotorcast.config import FEATURES, GATEWAY_FEATURES

# A number: optional sign, digits with optional point and exponent, or NaN or
# Infinity, with blanks, tabs or carriage returns around it.
NUMBER = r"^[ \t\r]*[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)[ \t\r]*$"

CORE_PARAMS = dict(numTrees=10, maxDepth=12, maxBins=32, impurity="gini", featureSubsetStrategy="sqrt")
GATEWAY_PARAMS = dict(numTrees=10, maxDepth=5, maxBins=32, impurity="gini")


def _number(text: Column) -> Column:
    cleaned = F.regexp_replace(text, r"^[ \t\r]+|[ \t\r]+$", "")
    return F.when(text.rlike(NUMBER), cleaned.try_cast("double"))


def tokenize(line: Column) -> Column:
    """Split at every single blank; empty tokens at the very end are dropped."""
    return F.split(F.rtrim(line, F.lit(" ")), " ", -1)


def parse_lines(lines: DataFrame, col: str = "value", names=FEATURES, materialize: bool = True) -> DataFrame:
    """Parse every line; adds ``label``, the six features and ``reason`` (NULL when parsed).

    Staged projections (tokens, then text pieces, then numbers, then the
    reason) keep each expression small. With ``materialize`` the parsed lines are
    checkpointed, so that later filters on their numbers read stored columns
    instead of deriving them again in every condition.
    """
    df = lines.select(F.col(col).alias("line"), tokenize(F.col(col)).alias("_t"))
    t = F.col("_t")
    df = df.select(
        "line",
        F.size(t).alias("_n"),
        F.get(t, 0).alias("_l"),
        *[F.get(t, i).alias(f"_s{i}") for i in range(3, 9)],
    )
    df = df.select(
        "line", "_n", "_l",
        *[F.coalesce(F.col(f"_s{i}").contains(":"), F.lit(False)).alias(f"_c{i}") for i in range(3, 9)],
        *[F.get(F.split(F.col(f"_s{i}"), ":", -1), 1).alias(f"_p{i}") for i in range(3, 9)],
    )
    df = df.select(
        "line", "_n", *[f"_c{i}" for i in range(3, 9)],
        _number(F.col("_l")).alias("_lv"),
        *[_number(F.col(f"_p{i}")).alias(f"_v{i}") for i in range(3, 9)],
    )
    no_colon = F.lit(False)
    bad_number = F.col("_lv").isNull()
    for i in range(3, 9):
        no_colon = no_colon | ~F.col(f"_c{i}")
        bad_number = bad_number | F.col(f"_v{i}").isNull()
    reason = (
        F.when(F.col("_n") < 9, F.lit("too_few_tokens"))
        .when(no_colon, F.lit("no_colon"))
        .when(bad_number, F.lit("not_a_number"))
    )
    df = df.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    out = df.select(
        "line",
        F.when(ok, F.col("_lv")).alias("label"),
        *[F.when(ok, F.col(f"_v{i}")).alias(name) for i, name in zip(range(3, 9), names)],
        "reason",
    )
    return out.checkpoint(eager=True) if materialize else out


def finite(names) -> Column:
    cond = F.lit(True)
    for n in names:
        cond = cond & ~F.isnan(n) & (F.abs(F.col(n)) != F.lit(float("inf")))
    return cond


def parsed_rows(parsed: DataFrame, names=FEATURES, strict: bool = False) -> DataFrame:
    """Rows that parsed: label and six features (``strict`` fails on the first bad line)."""
    if strict:
        parsed = parsed.withColumn(
            "label",
            F.when(
                F.col("reason").isNotNull(),
                F.raise_error(F.concat(F.lit("bad training line ("), F.col("reason"), F.lit("): "), F.col("line"))),
            ).otherwise(F.col("label")),
        )
    return parsed.where(F.col("reason").isNull()).select("label", *names)


def parse_errors(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("line", "reason")


def refused_lines(parsed: DataFrame, names=FEATURES, labels=None) -> DataFrame:
    """Every line that no model trains on, as it was read, with the reason.

    Besides lines that do not parse, these are lines with a feature that is not
    finite and, if ``labels`` are given, lines with another label.
    """
    reason = F.coalesce("reason", F.when(~finite(names), F.lit("non_finite_feature")))
    if labels is not None:
        reason = F.coalesce(reason, F.when(~F.col("label").isin(*labels), F.lit("unknown_label")))
    return parsed.select("line", reason.alias("reason")).where(F.col("reason").isNotNull())


def core_training_rows(rows: DataFrame, names=FEATURES) -> DataFrame:
    """Rows the core forest trains on: label 0, 1 or 2 and six finite features."""
    return rows.where(F.col("label").isin(0.0, 1.0, 2.0) & finite(names))


def assemble(rows: DataFrame, names=FEATURES, out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(names), outputCol=out, handleInvalid="keep").transform(rows)


def train_core_model(rows: DataFrame, seed: int = 42, names=FEATURES, **params) -> RandomForestClassificationModel:
    """Fit the core forest: 3 classes, 10 trees, gini, depth 12, 32 bins, sqrt subsets, unless ``params`` differ."""
    data = assemble(rows, names).select(F.col("label").cast("double").alias("label"), "features")
    rf = RandomForestClassifier(labelCol="label", featuresCol="features", seed=seed, **(CORE_PARAMS | params))
    return rf.fit(data)


def formula_features(rows: DataFrame) -> DataFrame:
    """``label ~ .`` over the seven gateway columns: features in column order, NaN kept."""
    cols = ["label", *GATEWAY_FEATURES]
    rf = RFormula(formula="label ~ .", featuresCol="features", labelCol="rf_label", handleInvalid="keep")
    return rf.fit(rows.select(*cols)).transform(rows.select(*cols))


def vector_columns(df: DataFrame, col: str = "features", names=GATEWAY_FEATURES) -> list[Column]:
    from pyspark.ml.functions import vector_to_array

    arr = vector_to_array(F.col(col))
    return [arr[i].alias(n) for i, n in enumerate(names)]


def index_labels(rows: DataFrame) -> DataFrame:
    """Labels as text numbered by descending frequency, ties by text (the StringIndexer order)."""
    model = StringIndexer(inputCol="label", outputCol="indexedLabel").fit(rows.select("label"))
    order = model.labels
    counts = rows.groupBy(F.col("label").cast("string").alias("label_text")).agg(F.count(F.lit(1)).alias("rows"))
    idx = F.array_position(F.array(*[F.lit(t) for t in order]), F.col("label_text"))
    return counts.withColumn("index", (idx - 1).cast("double")), order


def train_gateway_pipeline(rows: DataFrame, seed: int = 42) -> tuple[PipelineModel, list[str]]:
    """Fit formula, label indexer, 10-tree forest (Spark defaults otherwise) and label decoder."""
    cols = ["label", *GATEWAY_FEATURES]
    data = rows.select(*cols)
    indexer = StringIndexer(inputCol="label", outputCol="indexedLabel").fit(data)
    labels = list(indexer.labels)
    formula = RFormula(formula="label ~ .", featuresCol="features", labelCol="rf_label", handleInvalid="keep")
    rf = RandomForestClassifier(labelCol="indexedLabel", featuresCol="features", seed=seed, **GATEWAY_PARAMS)
    decoder = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=labels)
    model = Pipeline(stages=[formula, indexer, rf, decoder]).fit(data)
    return model, labels


def split_candidates(rows: DataFrame, names=FEATURES, bins: int = 32, accuracy: int = 10_000) -> DataFrame:
    """Per feature, the thresholds cutting it into ``bins`` near-equal-frequency bins.

    Features with at most ``bins`` distinct values get the midpoints between
    consecutive distinct values instead, as the forest's binning does.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).cast("double").alias("v")) for n in names]))
    long = rows.select(pairs.alias("p")).select("p.feature", "p.v")
    pcts = [b / bins for b in range(1, bins)]
    stats = long.groupBy("feature").agg(
        F.count_distinct("v").alias("d"), F.percentile_approx("v", pcts, accuracy).alias("q")
    )
    many = stats.where(F.col("d") > bins).select(
        "feature", F.posexplode("q").alias("i", "threshold")
    ).select("feature", (F.col("i") + 1).cast("int").alias("bin"), "threshold")
    few_feats = stats.where(F.col("d") <= bins).select("feature")
    # At most one row per feature name, so the broadcast is bounded by len(names).
    vals = long.join(F.broadcast(few_feats), "feature", "inner").distinct()
    w = Window.partitionBy("feature").orderBy("v")
    few = (
        vals.withColumn("prev", F.lag("v").over(w))
        .withColumn("bin", (F.row_number().over(w) - 1).cast("int"))
        .where(F.col("prev").isNotNull())
        .select("feature", "bin", ((F.col("prev") + F.col("v")) / 2).alias("threshold"))
    )
    return many.unionByName(few)


__all__ = ["RandomForestClassificationModel", "PipelineModel"]
