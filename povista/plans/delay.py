"""Jobs of the late-delivery classifier: train, score, re-source, summarise."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from povista.functions import cleaning as C
from povista.functions.formatting import risk_level
from povista.models.delay import DelayModel, DelayParams, feature_table, base_columns, latest_date
from povista.models import delay as D, metrics as M
from povista.models.reasons import contributions
from povista.operators import vendors as V
from povista.operators.orders import distinct_lines, pending_lines
from povista.operators.reports import vendors_per_product
from povista.plans.common import log, output, tables, write_and_read
from povista.sources import storage

RISK_THRESHOLD = 0.30
FALLBACK_ROWS = 20
# Thresholds a user can choose from, in percent.
THRESHOLD_CHOICES = range(10, 100, 5)


def model_folder(spark: SparkSession, source: str, params: DelayParams) -> str:
    return output(spark, source, f"models/delay/{params.tag()}")


def train_and_save(spark: SparkSession, source: str, params: DelayParams, lines: DataFrame | None = None) -> str:
    """Train (on ``lines``, if given), evaluate and commit the model with its evaluation tables."""
    order_lines = tables(spark, source).order_lines
    result = D.train(order_lines if lines is None else lines, params)
    log.info("delay training rows per class: %s", result.class_counts)
    path = storage.new_version(model_folder(spark, source, params))
    result.model.save(path)
    evaluation = {
        "metrics": (result.metrics, "metric string, value double"),
        "confusion": (result.confusion, "actual int, predicted int, count long"),
        "class_report": ([(r["cls"], r["precision"], r["recall"], r["f1"], r["support"]) for r in result.report],
                         "class string, precision double, recall double, f1 double, support double"),
        "importances": (result.importances, "feature string, importance double"),
        "class_counts": ([(int(k), int(v)) for k, v in result.class_counts.items()], "label int, rows long"),
    }
    for name, (rows, schema) in evaluation.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{path}/{name}")
    result.loss_curve.write.parquet(f"{path}/loss_curve")
    result.split.write.parquet(f"{path}/split")
    storage.write_text(spark, f"{path}/data.txt", D.data_fingerprint(order_lines))
    storage.mark_committed(spark, path)
    return path


def saved_model_path(spark: SparkSession, source: str, params: DelayParams = DelayParams(),
                     retrain: bool = False, fingerprint: str | None = None) -> str:
    """The committed model for these settings, trained if missing.

    With ``fingerprint``, a model learned from other rows does not count.
    """
    path = None if retrain else storage.latest_version(spark, model_folder(spark, source, params))
    if path and fingerprint and storage.read_text(spark, f"{path}/data.txt") != fingerprint:
        path = None
    return path or train_and_save(spark, source, params)


def current_model_path(spark: SparkSession, source: str, params: DelayParams) -> str:
    """The model of the resolved lines as they are now, trained if missing.

    Training is deterministic for given data and settings, so a committed
    model is reused while a fingerprint of the rows to learn from is the same.
    """
    return saved_model_path(spark, source, params, fingerprint=D.data_fingerprint(tables(spark, source).order_lines))


def load_model(spark: SparkSession, source: str, params: DelayParams = DelayParams()) -> DelayModel:
    return DelayModel.load(spark, saved_model_path(spark, source, params))


def train_delay_model(spark: SparkSession, source: str, params: DelayParams = DelayParams(),
                      retrain: bool = False) -> DataFrame:
    """Holdout and cross-validation metrics of the saved classifier."""
    path = saved_model_path(spark, source, params, retrain) if retrain else current_model_path(spark, source, params)
    return spark.read.parquet(f"{path}/metrics")


def delay_loss_curve(spark: SparkSession, source: str, params: DelayParams = DelayParams()) -> DataFrame:
    """The holdout log loss after each tree of the saved classifier, to see how many are worth growing."""
    curve = spark.read.parquet(f"{current_model_path(spark, source, params)}/loss_curve")
    return curve.select("trees", F.col("log_loss").alias("holdout_log_loss"))


def delay_feature_table(spark: SparkSession, source: str) -> DataFrame:
    """The feature table of every line, with code tables fitted on resolved lines.

    The fitted code tables are saved for scoring.
    """
    order_lines = tables(spark, source).order_lines
    lines = distinct_lines(order_lines)
    base = base_columns(lines, latest_date(order_lines))
    codes = D.fit_code_tables(base)
    path = storage.new_version(output(spark, source, "models/delay_codes"))
    codes.save(path)
    storage.mark_committed(spark, path)
    return feature_table(base, codes).select("line_id", *D.FEATURE_COLUMNS)


def score_pending(spark: SparkSession, source: str, model: DelayModel | None = None) -> DataFrame:
    """Every pending line with its probability and risk band, scored once and written."""
    model = model or load_model(spark, source)
    scored = model.score(pending_lines(tables(spark, source).order_lines))
    return write_and_read(scored.withColumn("risk_level", risk_level("delay_probability")), output(spark, source, "delay_scores"))


def worklist(scored: DataFrame, threshold: float = RISK_THRESHOLD,
             fallback_rows: int = FALLBACK_ROWS) -> DataFrame:
    """Lines at or above ``threshold``; if none, the most probable few, marked.

    Both branches are one lazy plan; the fallback is gated by a scalar count.
    """
    passing = scored.where(F.col("delay_probability") >= threshold)
    n_passing = passing.agg(F.count("*")).scalar()
    fallback = (scored.where(n_passing == 0)
                .orderBy(F.col("delay_probability").desc(), F.col("line_id").asc())
                .limit(fallback_rows).withColumn("is_fallback", F.lit(True)))
    return passing.withColumn("is_fallback", F.lit(False)).unionByName(fallback)


def score_high_risk_orders(spark: SparkSession, source: str,
                           threshold: float = RISK_THRESHOLD) -> DataFrame:
    scored = score_pending(spark, source)
    return worklist(scored, threshold).select(
        "line_id", "product_name", "status", "delay_probability", "risk_level", "is_fallback")


def delay_risk_reasons(spark: SparkSession, source: str, threshold: float = RISK_THRESHOLD,
                       params: DelayParams = DelayParams()) -> DataFrame:
    """How much each feature raises or lowers the predicted delay of every line on the risk worklist."""
    model = load_model(spark, source, params)
    return contributions(model.trees, worklist(score_pending(spark, source, model), threshold), "line_id")


def delay_backtest(spark: SparkSession, source: str, cutoff: dt.datetime = dt.datetime(2024, 7, 1),
                   params: DelayParams = DelayParams()) -> DataFrame:
    """The model's quality month by month, had it been trained at ``cutoff``."""
    return D.backtest(tables(spark, source).order_lines, cutoff, params)


def resource_at_risk_orders(spark: SparkSession, source: str,
                            threshold: float = RISK_THRESHOLD, top_n: int = 3) -> DataFrame:
    """Each at-risk line joined to the best alternative vendors of its product."""
    t = tables(spark, source)
    at_risk = worklist(score_pending(spark, source), threshold).select(
        "line_id", "product_name", "delay_probability", "risk_level")
    ranked = V.rank_vendors(V.quotes_in_force(t.vendor_offers, t.vendor_pool), top_n)
    return V.attach_vendors(at_risk, ranked, ["vendor_rank", "vendor_name", "lead_time_days",
                                              "base_price_inr", "vendor_score"]).select(
        "line_id", "product_name", "delay_probability", "risk_level", "vendor_rank",
        "vendor_name", "lead_time_days", "base_price_inr", "vendor_score")


def product_risk_summary(spark: SparkSession, source: str) -> DataFrame:
    """Per product with pending lines: risk, value waiting and vendor cover."""
    t = tables(spark, source)
    scored = score_pending(spark, source).where(F.col("product_name").isNotNull())
    g = scored.groupBy("product_name").agg(
        F.count("*").alias("pending_lines"),
        F.avg("delay_probability").alias("mean_probability"),
        F.count_if(F.col("delay_probability") > 0.60).alias("high_lines"),
        F.sum("raw_sales").alias("pending_value"))
    vendors = vendors_per_product(t.vendor_offers)
    return (g.join(vendors, "product_name", "left")
            .withColumn("vendors", F.coalesce("vendors", F.lit(0)).cast("bigint")))


def scored_holdout(spark: SparkSession, source: str, path: str) -> DataFrame:
    """The holdout lines of the model saved in ``path``, scored as the table holds them now."""
    held = spark.read.parquet(f"{path}/split").where("is_test").select("line_id")
    labelled = tables(spark, source).order_lines.where(F.col("late_delivery_risk").isin(0, 1))
    return DelayModel.load(spark, path).score(distinct_lines(labelled).join(held, "line_id", "left_semi"))


def delay_confusion_matrix(spark: SparkSession, source: str, params: DelayParams = DelayParams()) -> DataFrame:
    """Holdout counts of actual against predicted class."""
    scored = scored_holdout(spark, source, saved_model_path(spark, source, params))
    predicted = (F.col("delay_probability") >= params.decision_threshold).cast("int")
    return M.confusion_matrix(scored.withColumn("pred", predicted), "label", "pred")


def delay_model_report(spark: SparkSession, source: str, params: DelayParams = DelayParams()) -> DataFrame:
    """Per-class precision, recall, F1 and support on the holdout,
    with accuracy and the macro and weighted means."""
    cells = [tuple(r) for r in delay_confusion_matrix(spark, source, params).collect()]
    rows = [(r["cls"], r["precision"], r["recall"], r["f1"], r["support"]) for r in M.classification_report(cells)]
    return spark.createDataFrame(rows, "class string, precision double, recall double, f1 double, support double")


def delay_feature_importance(spark: SparkSession, source: str, params: DelayParams = DelayParams()) -> DataFrame:
    """The 15 most important features of the model of the current resolved lines."""
    return spark.read.parquet(f"{current_model_path(spark, source, params)}/importances")


def delay_threshold_choice(spark: SparkSession, source: str, params: DelayParams = DelayParams()) -> DataFrame:
    """Per risk threshold, the pending lines it flags and how right it was on the holdout.

    Both populations are counted in one pass for all thresholds.
    """
    path = saved_model_path(spark, source, params)
    pending = score_pending(spark, source, DelayModel.load(spark, path))
    held = scored_holdout(spark, source, path).select("delay_probability", F.col("label").alias("late"))
    both = held.unionByName(pending.select("delay_probability", F.lit(None).cast("int").alias("late")))
    late = F.coalesce(F.col("late") == 1, F.lit(False))
    counts = [F.count_if(late).alias("late_lines")]
    for pct in THRESHOLD_CHOICES:
        flagged = F.col("delay_probability") >= pct / 100
        counts.append(F.struct(
            F.lit(pct).alias("threshold_pct"), F.count_if(flagged & F.col("late").isNull()).alias("pending_flagged"),
            F.count_if(flagged & F.col("late").isNotNull()).alias("holdout_flagged"),
            F.count_if(flagged & late).alias("late_flagged")).alias(f"at_{pct}"))
    table = both.agg(*counts).select("late_lines", F.inline(F.array(*[f"at_{pct}" for pct in THRESHOLD_CHOICES])))
    share = lambda of: F.when(F.col(of) > 0, F.col("late_flagged") / F.col(of))
    return table.select("threshold_pct", "pending_flagged", "holdout_flagged", "late_flagged",
                        share("holdout_flagged").alias("precision"), share("late_lines").alias("recall"))


def delay_model_drift(spark: SparkSession, source: str,
                      params: DelayParams = DelayParams()) -> DataFrame:
    """The saved model's holdout metrics next to the same metrics now.

    "Now" scores every resolved, labelled line the model was not trained
    on: its holdout plus lines resolved since. A falling AUC or a rising
    log loss says it is time to retrain.
    """
    path = saved_model_path(spark, source, params)
    model = DelayModel.load(spark, path)
    trained = spark.read.parquet(f"{path}/split").where(~F.col("is_test")).select("line_id")
    lines = distinct_lines(tables(spark, source).order_lines)
    resolved = lines.where(C.is_resolved(C.clean_status("order_status"))
                           & F.col("late_delivery_risk").isin(0, 1))
    unseen = resolved.join(trained, "line_id", "left_anti")
    scored = model.score(unseen).persist()
    now = D.evaluate(scored, params.decision_threshold)
    scored.unpersist()
    saved = {r["metric"]: r["value"] for r in spark.read.parquet(f"{path}/metrics").collect()}
    holdout_rows = spark.read.parquet(f"{path}/split").where(F.col("is_test")).count()
    rows = [("auc", saved.get("holdout_auc"), now["auc"]),
            ("log_loss", saved.get("holdout_log_loss"), now["log_loss"]),
            ("accuracy", saved.get("holdout_accuracy"), now["accuracy"]),
            ("rows", float(holdout_rows), now["rows"])]
    out = spark.createDataFrame(rows, "metric string, at_training double, now double")
    return out.withColumn("change", F.col("now") - F.col("at_training"))
