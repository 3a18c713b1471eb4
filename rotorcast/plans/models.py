"""Training jobs: parse labelled text, fit and persist the forests, export and publish.

Each job takes a Spark session and the folder of stored tables and returns a
DataFrame. Models, node tables, quarantines and published records are written
under a fresh run folder of ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorcast.config import CLASSES, FEATURES, GATEWAY_FEATURES, MODEL_TOPIC, table_path, work_dir
from rotorcast.operators import training as TR
from rotorcast.operators import wear
from rotorcast.operators.forest import hard_vote, load_spark_forest, soft_vote_index, spark_model_nodes
from rotorcast.operators.newest import utc_day
from rotorcast.operators.replay import alerts_by_run
from rotorcast.plans.history import stored_readings
from rotorcast.plans.messages import live_features, read_forest
from rotorcast.schemas import TRAINING_TEXT
from rotorcast.sources.sinks import write_table


def read_training_text(spark: SparkSession, path: str) -> DataFrame:
    """Training lines from a Parquet table of lines, or a folder of text files."""
    if path.endswith(".parquet"):
        return spark.read.schema(TRAINING_TEXT).parquet(path)
    return spark.read.text(path)


def _parsed(spark, tables_dir, names=FEATURES, materialize=True):
    return TR.parse_lines(read_training_text(spark, table_path(tables_dir, "training_text")), names=names, materialize=materialize)


def parse_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label and six features of every line that parses."""
    return TR.parsed_rows(_parsed(spark, tables_dir, materialize=False))


def training_parse_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that fail to parse, with the reason; written as a quarantine table."""
    bad = TR.parse_errors(_parsed(spark, tables_dir))
    return write_table(bad, work_dir(spark, "training_quarantine") + "/quarantine")


def formula_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gateway model's feature vector from 'label ~ .', as six columns."""
    rows = TR.parsed_rows(_parsed(spark, tables_dir, GATEWAY_FEATURES), GATEWAY_FEATURES)
    out = TR.formula_features(rows)
    return out.select("label", *TR.vector_columns(out))


def index_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training labels numbered by descending frequency."""
    rows = TR.parsed_rows(_parsed(spark, tables_dir))
    table, _order = TR.index_labels(rows)
    return table


def core_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows the core forest trains on (valid labels, finite features)."""
    return TR.core_training_rows(TR.parsed_rows(_parsed(spark, tables_dir)))


def fit_and_save_core(spark: SparkSession, rows: DataFrame, path: str, seed: int = 42, check: bool = True, **params):
    """Fit the core forest and save it; with ``check`` the reloaded forest must
    predict every training row exactly as the fitted one does."""
    model = TR.train_core_model(rows, seed=seed, **params)
    model.write().overwrite().save(path)
    if check:
        loaded = RandomForestClassificationModel.load(path)
        data = TR.assemble(rows).select("features")
        before = model.transform(data).select("features", F.col("prediction").alias("_before"))
        both = loaded.transform(before).where(F.col("_before") != F.col("prediction"))
        bad = both.limit(1).count()
        if bad:
            raise RuntimeError(f"forest reloaded from {path} predicts differently from the fitted one")
    return model


def score_core(spark: SparkSession, model_path: str, rows: DataFrame) -> DataFrame:
    """Hard-vote scores of ``rows`` by the forest saved at ``model_path``."""
    forest = load_spark_forest(spark_model_nodes(spark, model_path))
    return hard_vote(rows, forest, list(FEATURES))


def _core_model(spark, tables_dir):
    """Fit and save the core forest, with refused lines beside it: its path and the rows it was trained on."""
    run = work_dir(spark, "core_model")
    parsed = _parsed(spark, tables_dir)
    write_table(TR.refused_lines(parsed, labels=[float(c) for c in CLASSES]), run + "/quarantine")
    rows = TR.core_training_rows(TR.parsed_rows(parsed)).checkpoint(eager=True)
    fit_and_save_core(spark, rows, run + "/model")
    return run + "/model", rows


def train_core_state_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the core forest, save it, reload it and score every trained row."""
    path, rows = _core_model(spark, tables_dir)
    scored = score_core(spark, path, rows)
    return scored.select(F.col("label").cast("int").alias("label"), F.col("state").alias("prediction"))


def evaluate_holdout(spark: SparkSession, tables_dir: str, seed: int = 7) -> DataFrame:
    """Train on a 70% split, hard-vote the other 30%: error and success shares."""
    rows = TR.core_training_rows(TR.parsed_rows(_parsed(spark, tables_dir))).checkpoint(eager=True)
    train, test = rows.randomSplit([0.7, 0.3], seed=seed)
    run = work_dir(spark, "holdout_model")
    fit_and_save_core(spark, train, run + "/model", seed=seed, check=False)
    scored = score_core(spark, run + "/model", test)
    hit = (F.col("state") == F.col("label").cast("int")).cast("double")
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        (1.0 - F.avg(hit)).alias("error"),
        F.avg(hit).alias("success"),
    )


def cross_validate_forests(spark: SparkSession, tables_dir: str, depths: tuple[int, ...] = (12, 5), folds: int = 5, seed: int = 7) -> DataFrame:
    """How often forests of each depth take one class for another, on rows they were not trained on.

    Equal rows share a fold, so no copy of a tested row is trained on. Every pair of
    classes has a row for each depth, with ``n`` 0 where it never occurred.
    """
    fold = F.pmod(F.xxhash64("label", *FEATURES), F.lit(folds)).alias("fold")
    rows = core_training_rows(spark, tables_dir).select("label", *FEATURES, fold).checkpoint(eager=True)
    run = work_dir(spark, "cross_validation")
    pairs = spark.createDataFrame([(d, x, y, 0) for d in depths for x in CLASSES for y in CLASSES], "max_depth int, label int, prediction int, n bigint")
    for depth in depths:
        for k in range(folds):
            model = f"{run}/depth_{depth}_fold_{k}"
            fit_and_save_core(spark, rows.where(F.col("fold") != k), model, seed=seed, check=False, maxDepth=depth)
            tested = score_core(spark, model, rows.where(F.col("fold") == k))
            pairs = pairs.unionByName(tested.groupBy(F.lit(depth).alias("max_depth"), F.col("label").cast("int").alias("label"), F.col("state").alias("prediction")).agg(F.count("*").alias("n")))
    return pairs.groupBy("max_depth", "label", "prediction").agg(F.sum("n").alias("n"))


def suspect_labels(lines: DataFrame, folds: int = 5, seed: int = 7) -> DataFrame:
    """Training lines (``value``) whose label forests trained on other lines do not confirm.

    Lines with equal features share a fold and are judged by one forest, which saw
    none of them. Returns ``line``, ``label``, ``suggested`` and ``votes``, the number of trees for
    the suggestion. With fewer than two folds filled, nothing can be judged and no row is returned.
    """
    spark = lines.sparkSession
    parsed = TR.parse_lines(lines)
    # Adding 0.0 turns -0.0 into 0.0, so that equal features hash alike.
    fold = F.pmod(F.xxhash64(*(F.col(n) + F.lit(0.0) for n in FEATURES)), F.lit(folds)).alias("fold")
    rows = TR.core_training_rows(parsed.where("reason IS NULL")).select("line", "label", *FEATURES, fold).checkpoint(eager=True)
    found = spark.createDataFrame([], "line string, label int, suggested int, votes int")
    filled = sorted(r["fold"] for r in rows.select("fold").distinct().collect())
    run = work_dir(spark, "label_review")
    for k in filled if len(filled) > 1 else ():
        fit_and_save_core(spark, rows.where(F.col("fold") != k), f"{run}/fold_{k}", seed=seed, check=False)
        judged = score_core(spark, f"{run}/fold_{k}", rows.where(F.col("fold") == k))
        votes = F.greatest(*(f"votes_{c}" for c in CLASSES))
        found = found.unionByName(judged.select("line", F.col("label").cast("int").alias("label"), F.col("state").alias("suggested"), votes.alias("votes")))
    return found.where("suggested != label")


def suspect_training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training lines whose label is probably wrong, to be corrected before the next training."""
    return suspect_labels(read_training_text(spark, table_path(tables_dir, "training_text")))


def compare_forests(readings: DataFrame, saved: dict, retrained: dict) -> DataFrame:
    """The alerts that two forests raise over the same ``readings``, each with its own memory, and which of them does."""
    first = hard_vote(readings, saved, list(FEATURES)).select("motor_id", "millis", *FEATURES, F.col("state").alias("_saved"))
    both = F.array(F.struct(F.lit(0).alias("run"), F.col("_saved").alias("state")), F.struct(F.lit(1).alias("run"), F.col("state")))
    scored = hard_vote(first, retrained, list(FEATURES)).select("motor_id", "millis", F.inline(both))
    flags = (F.array_contains("runs", run).alias(name) for run, name in enumerate(("saved", "retrained")))
    return alerts_by_run(scored).select("motor_id", "millis", "state", *flags)


def retrained_model_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which alerts of the stored history would stay, vanish or appear with a forest trained anew.

    The new forest is saved in a folder of its own; the one in use is only read.
    """
    path, _rows = _core_model(spark, tables_dir)
    return compare_forests(stored_readings(spark, tables_dir), read_forest(spark, tables_dir), load_spark_forest(spark_model_nodes(spark, path)))


def fit_time_to_failure(readings: DataFrame, path: str) -> DataFrame:
    """Fit the time until a motor's next rotor lock to its sensor values by least squares, and save the model at ``path``.

    ``readings`` has ``motor_id``, ``millis``, ``state`` and the features. Those with a
    feature that is not finite can end the wait of others, but are neither trained on nor returned.
    ``predicted_ms`` comes from the saved model; without any lock there is no model, and it is NULL.
    """
    rows = wear.until_lock(readings).where(TR.finite(FEATURES)).select("motor_id", "millis", *FEATURES, "observed_ms").checkpoint(eager=True)
    known = rows.where("observed_ms IS NOT NULL")
    if known.isEmpty():
        return rows.select("motor_id", "millis", "observed_ms", F.lit(None).cast("double").alias("predicted_ms"))
    fitted = LinearRegression(labelCol="observed_ms", predictionCol="predicted_ms", solver="normal").fit(TR.assemble(known))
    fitted.write().save(path)
    loaded = LinearRegressionModel.load(path)
    if (loaded.coefficients, loaded.intercept) != (fitted.coefficients, fitted.intercept):
        raise RuntimeError(f"the model reloaded from {path} differs from the fitted one")
    return loaded.transform(TR.assemble(rows)).select("motor_id", "millis", "observed_ms", "predicted_ms")


def train_time_to_failure_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn from the stored history how sensor values foretell the next rotor lock."""
    scored = hard_vote(stored_readings(spark, tables_dir), read_forest(spark, tables_dir), list(FEATURES))
    run = work_dir(spark, "time_to_failure")
    # Sorting into ranges reads the readings twice; stored, they are scored once.
    readings = write_table(scored.select("motor_id", "millis", "state", *FEATURES), run + "/readings")
    return fit_time_to_failure(readings, run + "/model")


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feature and UTC day of arrival: how far the live values have moved from the trained ones."""

    def long(rows: DataFrame, *keys: str) -> DataFrame:
        values = F.array(*(F.struct(F.lit(n).alias("feature"), F.col(n).alias("value")) for n in FEATURES))
        return rows.select(*keys, F.inline(values))

    live = live_features(spark, tables_dir).withColumn("day", utc_day(F.unix_millis("arrived_at")))
    return wear.drift(long(core_training_rows(spark, tables_dir)), long(live, "day"))


def feature_split_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 31 equal-frequency split thresholds of every core feature."""
    rows = TR.core_training_rows(TR.parsed_rows(_parsed(spark, tables_dir)))
    return TR.split_candidates(rows)


def _gateway(spark, tables_dir):
    run = work_dir(spark, "gateway_model")
    parsed = _parsed(spark, tables_dir, GATEWAY_FEATURES)
    rows = TR.parsed_rows(parsed, GATEWAY_FEATURES)
    # The forest refuses NaN and infinite features: such lines join the quarantine.
    write_table(TR.refused_lines(parsed, GATEWAY_FEATURES), run + "/quarantine")
    rows = rows.where(TR.finite(GATEWAY_FEATURES)).checkpoint(eager=True)
    model, labels = TR.train_gateway_pipeline(rows)
    model.write().overwrite().save(run + "/pipeline")
    rf_path = run + "/forest"
    model.stages[2].write().overwrite().save(rf_path)
    nodes = export_nodes(spark, rf_path, labels)
    nodes = write_table(nodes, run + "/model_nodes")
    return run, model, labels, rows, nodes


def export_nodes(spark: SparkSession, forest_path: str, labels: list[str]) -> DataFrame:
    """Node table of a saved gateway forest, with each leaf's label text."""
    nodes = spark_model_nodes(spark, forest_path)
    lab = F.array(*[F.lit(t) for t in labels])
    best = F.expr(
        "aggregate(class_counts, named_struct('i', 0, 'bi', 0, 'bv', CAST(NULL AS DOUBLE)), "
        "(a, v) -> named_struct('i', a.i + 1, 'bi', IF(a.bv IS NULL OR v > a.bv, a.i, a.bi), "
        "'bv', IF(a.bv IS NULL OR v > a.bv, v, a.bv)), a -> a.bi)"
    )
    return nodes.select(
        "tree_id", "node_id", "is_leaf", "feature", "threshold", "left_child", "right_child", "class_counts",
        F.when(F.col("is_leaf"), F.get(lab, best)).alias("leaf_label"),
    )


def train_gateway_state_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save the gateway pipeline; every trained row with its predicted label."""
    _run, model, _labels, rows, _nodes = _gateway(spark, tables_dir)
    return model.transform(rows.select("label", *GATEWAY_FEATURES)).select("label", "predicted_label")


def export_model_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted gateway forest as a node table (written next to the model)."""
    _run, _model, _labels, _rows, nodes = _gateway(spark, tables_dir)
    return nodes


def score_exported(nodes: DataFrame, labels: list[str], rows: DataFrame) -> DataFrame:
    """Soft-vote the exported node table and decode the index to its label text."""
    forest = load_spark_forest(
        nodes.withColumn("prediction", F.lit(0.0))
    )
    scored = soft_vote_index(rows, forest, list(GATEWAY_FEATURES), len(labels))
    lab = F.array(*[F.lit(t) for t in labels])
    return scored.withColumn("node_label", F.get(lab, F.col("prediction_index").cast("int")))


def model_records(nodes: DataFrame, publish: bool = False, topic: str = MODEL_TOPIC) -> DataFrame:
    """One record per tree for the model topic, NULL key; empty unless ``publish``."""
    cols = ["tree_id", "node_id", "is_leaf", "feature", "threshold", "left_child", "right_child", "class_counts", "leaf_label"]
    per_tree = nodes.groupBy("tree_id").agg(
        F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in cols]))).alias("nodes")
    )
    out = per_tree.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("string").alias("key"),
        "tree_id",
        F.to_json("nodes", {"ignoreNullFields": "false"}).alias("value"),
    )
    return out if publish else out.limit(0)


def publish_gateway_model(spark: SparkSession, tables_dir: str, publish: bool = False) -> DataFrame:
    """Publish the exported gateway forest, one record per tree, to the model sink; without ``publish`` no record is made."""
    run, _model, _labels, _rows, nodes = _gateway(spark, tables_dir)
    records = model_records(nodes, publish=publish)
    if not publish:
        return records
    return write_table(records, run + "/model_topic")


def published_gateway_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the gateway forest and publish it: the records that were written."""
    return publish_gateway_model(spark, tables_dir, publish=True)
