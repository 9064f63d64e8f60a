"""The late-delivery classifier: features, training, evaluation and scoring.

Features are leak-free: real shipping days, shipping delay and status are
left out, because they define the label or are unknown while an order is
pending. Category codes are fitted once on resolved lines and saved with
the model, so a line's codes (and its probability) never depend on which
other lines are scored. Order age is measured against the latest order date
of the training data, saved with the model for the same reason.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from povista.functions import cleaning as C
from povista.functions.draws import uniform
from povista.llm.tables import written
from povista.models import boosting, metrics as M
from povista.models.boosting import BoostedTrees, BoostParams
from povista.models.codes import CodeTable
from povista.operators.orders import distinct_lines, order_age_days, row_fingerprint
from povista.operators.ranking import rank_within
from povista.sources import storage

NUMERIC_FEATURES = (
    "days_for_shipment_scheduled", "days_since_order", "benefit_per_order", "sales",
    "order_item_quantity", "order_item_discount_rate", "order_item_profit_ratio",
    "order_item_total", "sales_per_customer", "product_price", "order_profit_per_order")
CATEGORICAL_FEATURES = ("shipping_mode", "category_name", "customer_segment", "order_country")
CODE_COLUMNS = tuple(f"{c}_code" for c in CATEGORICAL_FEATURES)
FEATURE_COLUMNS = NUMERIC_FEATURES + CODE_COLUMNS


# Lines of each class from which the borders of feature bins are taken.
BORDER_LINES = 25_000


@dataclass(frozen=True)
class DelayParams(BoostParams):
    """Boosted-tree settings and the evaluation design."""
    holdout: float = 0.2
    folds: int = 5
    decision_threshold: float = 0.5

    def tag(self) -> str:
        return "-".join(str(v) for v in asdict(self).values())


def latest_date(order_lines: DataFrame):
    """The latest readable order date, as a Python value (one scalar)."""
    return order_lines.agg(F.max(C.order_date_value(order_lines))).first()[0]


def base_columns(lines: DataFrame, as_of: dt.datetime | None, *more: Column) -> DataFrame:
    """Per line: status, label, numeric features with 0 for missing, raw categories, and ``more`` columns of the line."""
    as_of_col = C.ntz_literal(as_of)
    out = lines.select(
        "line_id", "product_name", C.clean_status("order_status").alias("status"),
        F.col("late_delivery_risk").alias("label"),
        order_age_days(C.order_date_value(lines), as_of_col).cast("double").alias("days_since_order"),
        *[C.number_or(c, 0.0).alias(c) for c in NUMERIC_FEATURES if c != "days_since_order"],
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in CATEGORICAL_FEATURES],
        C.nan_to_null("sales").alias("raw_sales"), *more)
    return out


def fit_code_tables(base: DataFrame) -> CodeTable:
    """Codes per category column, fitted on resolved lines."""
    return CodeTable.fit(base.where(C.is_resolved("status")), CATEGORICAL_FEATURES)


def feature_table(base: DataFrame, codes: CodeTable) -> DataFrame:
    """Line id, the eleven numbers as doubles and four integer codes."""
    return codes.encode(base).select(
        "line_id", *[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES], *CODE_COLUMNS,
        "status", "label", "product_name", "raw_sales")


class DelayModel:
    """Code tables, boosted trees and the as-of date for order age."""

    def __init__(self, codes: CodeTable, trees: BoostedTrees, as_of: dt.datetime | None, params: DelayParams):
        self.codes, self.trees, self.as_of, self.params = codes, trees, as_of, params

    def dated(self, as_of: dt.datetime | None) -> "DelayModel":
        """The same model with order age counted to another date."""
        return DelayModel(self.codes, self.trees, as_of, self.params)

    def features(self, lines: DataFrame) -> DataFrame:
        return feature_table(base_columns(lines, self.as_of), self.codes)

    def score(self, lines: DataFrame) -> DataFrame:
        """Distinct lines with their late-delivery probability (``delay_probability``)."""
        return self.features(lines).withColumn("delay_probability", self.trees.probability())

    def save(self, path: str) -> None:
        spark = SparkSession.getActiveSession()
        self.codes.save(os.path.join(path, "codes"))
        self.trees.save(spark, path)
        meta = {"as_of": self.as_of.isoformat() if self.as_of else None, "params": asdict(self.params)}
        storage.write_text(spark, os.path.join(path, "meta.json"), json.dumps(meta))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DelayModel":
        meta = json.loads(storage.read_text(spark, os.path.join(path, "meta.json")))
        as_of = dt.datetime.fromisoformat(meta["as_of"]) if meta["as_of"] else None
        return cls(CodeTable.load(spark, os.path.join(path, "codes"), CATEGORICAL_FEATURES), BoostedTrees.load(spark, path),
                   as_of, DelayParams(**meta["params"]))


@dataclass
class TrainingResult:
    model: DelayModel
    metrics: list[tuple[str, float]]
    confusion: list[tuple[int, int, int]]
    report: list[dict]
    importances: list[tuple[str, float]]
    class_counts: dict
    split: DataFrame
    loss_curve: DataFrame


def data_fingerprint(order_lines: DataFrame) -> str:
    """A text that changes with the rows a model learns from, not with their order or redelivery."""
    learned = order_lines.where(C.is_resolved(C.clean_status("order_status"))).drop("loaded_at")
    marks = learned.select(row_fingerprint(sorted(learned.columns)).alias("mark")).distinct()
    rows, mark = marks.agg(F.count("*"), F.bit_xor("mark")).first()
    return f"{rows}-{(mark or 0) & (1 << 64) - 1:016x}"


def labelled(features: DataFrame) -> DataFrame:
    """The resolved lines whose label is known: those a model learns from or is judged by."""
    return features.where(C.is_resolved("status") & F.col("label").isin(0, 1))


def ranked_by_class(rows: DataFrame, seed: int) -> DataFrame:
    """Rows with their rank within their class (``class_rank``), in the order of a seeded hash of the line id.

    Written once, as every pass of training reads them.
    """
    rows = written(rows.withColumn("_u", uniform(F.lit(seed), "line_id")), "labelled-lines")
    return written(rank_within(rows, "label", ["_u", "line_id"], "class_rank").drop("_u"), "ranked-lines")


def fit_trees(rows: DataFrame, learns: list[Column], params: BoostParams,
              features: tuple[str, ...] = FEATURE_COLUMNS) -> list[BoostedTrees]:
    """One model per condition in ``learns``, from ranked rows."""
    return boosting.fit(rows, list(features), "label", "line_id", learns, rows.where(F.col("class_rank") < BORDER_LINES), params)


def cv_metrics(rows: DataFrame, models: list[BoostedTrees]) -> list[tuple[str, float]]:
    """Mean and population deviation of the fold AUCs.

    Every row is scored once, by the model that has not learned from it.
    """
    scored = [rows.where(F.col("fold") == k).select("fold", "label", m.probability().alias("p")) for k, m in enumerate(models)]
    aucs = M.roc_auc_by(written(reduce(DataFrame.unionAll, scored), "fold-scores"), "fold", "label", "p").orderBy("fold").collect()
    known = [r.auc for r in aucs if r.auc is not None]
    if not known:
        return []
    mean = sum(known) / len(known)
    return [("cv_auc_mean", mean), ("cv_auc_std", (sum((a - mean) ** 2 for a in known) / len(known)) ** 0.5)]


def train(order_lines: DataFrame, params: DelayParams = DelayParams()) -> TrainingResult:
    """Fit the classifier on resolved lines and evaluate it on the holdout and by cross-validation.

    The holdout is the first 20% of each class and the folds are class rank
    modulo 5: exact, stratified, and independent of partitioning. The fold
    models grow in the same passes as the model that is kept.
    """
    as_of = latest_date(order_lines)
    base = base_columns(distinct_lines(order_lines), as_of)
    base = written(base.where(C.is_resolved("status")), "resolved-lines")
    codes = fit_code_tables(base)
    rows = ranked_by_class(labelled(feature_table(base, codes)), params.seed).withColumns({
        "is_test": F.col("class_rank") < F.round(F.col("class_rank_of") * params.holdout),
        "fold": F.col("class_rank") % params.folds})
    trees, *folds = fit_trees(rows, [~F.col("is_test"), *[F.col("fold") != k for k in range(params.folds)]], params)

    held = rows.where("is_test").withColumn("p", trees.probability()).persist()
    test = held.withColumn("pred", (F.col("p") >= params.decision_threshold).cast("int"))
    curve = trees.loss_by_tree(rows.where("is_test"), "label").checkpoint()
    confusion = [tuple(r) for r in M.confusion_matrix(test, "label", "pred").collect()]
    report = M.classification_report(confusion)
    accuracy = next(r["precision"] for r in report if r["cls"] == "accuracy")
    last = curve.where(F.col("trees") == params.trees).first()
    metrics = [("holdout_auc", M.roc_auc(test, "label", "p")), ("holdout_log_loss", last and last.log_loss),
               ("holdout_accuracy", accuracy), *cv_metrics(rows, folds)]
    held.unpersist()
    class_counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    return TrainingResult(DelayModel(codes, trees, as_of, params), metrics, confusion, report, trees.importances()[:15],
                          class_counts, rows.select("line_id", "is_test"), curve)


def backtest(order_lines: DataFrame, cutoff: dt.datetime, params: BoostParams) -> DataFrame:
    """How a model fitted at ``cutoff`` would have judged the orders placed since, per month.

    It learns from lines delivered before then. Order age is left out, as it
    is 0 when an order is placed.
    """
    features = tuple(c for c in FEATURE_COLUMNS if c != "days_since_order")
    lines, at = distinct_lines(order_lines), C.ntz_literal(cutoff)
    ordered, days = C.order_date_value(lines), C.real_days_value(lines)
    dated = base_columns(lines, None, ordered.alias("ordered"), F.timestamp_add("DAY", days, ordered).alias("delivered"))
    base = written(labelled(dated).where("line_id IS NOT NULL"), "dated-lines")
    known = base.where(F.col("delivered") < at)
    codes = CodeTable.fit(known, CATEGORICAL_FEATURES)
    model, = fit_trees(ranked_by_class(codes.encode(known), params.seed), [F.lit(True)], params, features)
    later = base.where(F.col("ordered") >= at).withColumn("month", F.trunc("ordered", "month"))
    scored = written(codes.encode(later).withColumn("p", model.probability()).select("month", "label", "p"), "judged-lines")
    months = scored.groupBy("month").agg(
        F.count("*").alias("lines"), F.count_if(F.col("label") == 1).alias("late_lines"), F.avg("p").alias("mean_probability"),
        F.avg(M.log_loss_term("label", "p")).alias("log_loss"))
    return months.join(M.roc_auc_by(scored, "month", "label", "p"), "month").select(
        "month", "lines", "late_lines", "mean_probability", "auc", "log_loss")


def evaluate(scored: DataFrame, threshold: float = 0.5) -> dict[str, float]:
    """AUC, log loss, accuracy and row count of labelled, scored lines."""
    scored = scored.withColumn("pred", (F.col("delay_probability") >= threshold).cast("int"))
    r = scored.agg(F.count("*").alias("rows"),
                   F.avg((F.col("pred") == F.col("label")).cast("double")).alias("accuracy")).first()
    return {"auc": M.roc_auc(scored, "label", "delay_probability"),
            "log_loss": M.log_loss(scored, "label", "delay_probability"),
            "accuracy": r["accuracy"], "rows": float(r["rows"])}
