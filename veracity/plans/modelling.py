"""Training, scoring and evaluation jobs for fake-review detection and sentiment.

The words of the examples are counted once for all tasks and models of a job. A
task run fits the feature stages on the training rows, fits the classifiers on the shared features, scores the test
rows and writes the scored rows to the shared checkpoint folder
(``checkpoint()``), so every metric reads them without refitting and without
the models' lineage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veracity.operators import cleaning, metrics, models, text
from veracity.plans.review_data import ReviewData
from veracity.session import scratch_path, shared_root
from veracity.sources import reports

KEY = cleaning.REVIEW_KEY
TASKS = ["fake", "sentiment"]


@dataclass
class TaskRun:
    task: str
    feature_set: str
    fitted: models.FittedModels
    scored: DataFrame          # task, model, key, label, score, prediction (test rows)
    train_share: float         # training share of class 1
    majority_class: int        # training majority class, ties to 1

    def model(self, name: str):
        return self.fitted.models[name]


def _labelled_examples(data: ReviewData, task: str) -> DataFrame:
    return models.examples(data.modelling, task)


def counted_examples(data: ReviewData, tasks: list[str], feature_sets: list[str] | None = None,
                     text_features: int = models.DEFAULT_TEXT_FEATURES, keep_partitions: bool = True) -> DataFrame:
    """Reviews with a label of any of the tasks: key, split, labels and what the feature stages read.

    Text is left unread if no feature set, by default those of the tasks, uses it.
    """
    specs = [models.FeatureSpec(task, name, [], text_features) for task in tasks
             for name in feature_sets or [models.DEFAULT_FEATURE_SET[task]]]
    spec = next((s for s in specs if s.uses_text()), specs[0])
    if spec.uses_text():
        spec.stop_words = text.stop_word_list(data.stop_words)
    labels = [models.TASK_LABELS[task] for task in tasks]
    labelled = data.modelling.where(F.coalesce(*labels).isNotNull())
    return models.counted_rows(labelled, spec, [*KEY, "is_train", *labels], keep_partitions)


def run_task(spark: SparkSession, tables_dir: str, task: str, feature_set: str | None = None,
             model_names: list[str] | None = None,
             text_features: int = models.DEFAULT_TEXT_FEATURES,
             data: ReviewData | None = None, examples: DataFrame | None = None) -> TaskRun:
    """Fits the task's models on its training examples and scores its test examples.

    ``examples`` may pass the rows of ``counted_examples`` if several runs share them.
    """
    shared_root(spark)
    data = data or ReviewData(spark, tables_dir)
    feature_set = feature_set or models.DEFAULT_FEATURE_SET[task]
    model_names = model_names or models.MODEL_NAMES
    spec = models.FeatureSpec(task, feature_set, [], text_features)
    if spec.uses_text():
        spec.stop_words = text.stop_word_list(data.stop_words)
    if examples is None:
        examples = counted_examples(data, [task], [feature_set], text_features)
    ex = models.examples(examples, task)
    train = ex.filter(F.col("is_train"))
    test = ex.filter(~F.col("is_train"))
    stats = train.agg(F.count(F.lit(1)).alias("n"),
                      F.sum("label").alias("n1")).first()
    n, n1 = int(stats["n"]), int(stats["n1"] or 0)
    if n == 0:
        raise ValueError(f"task {task!r} has no training examples")
    fitted = models.fit_models(train, spec, model_names)
    keep = [*KEY, F.col("label").cast("int").alias("label")]
    featurised = models.feature_rows(fitted.feature_model, test, [*KEY, "label"])
    scored = _union([models.score(fitted.classifiers[name], featurised, keep)
                     .select(F.lit(task).alias("task"), F.lit(name).alias("model"), "*")
                     for name in model_names]).checkpoint()
    return TaskRun(task, feature_set, fitted, scored, n1 / n, 1 if 2 * n1 >= n else 0)


def majority_scored(run: TaskRun) -> DataFrame:
    """Test rows scored by the majority-class baseline: the training share of class 1
    as score, the training majority class as prediction."""
    first = run.scored.filter(F.col("model") == run.scored.select("model").first()["model"])
    return first.select("task", F.lit("majority").alias("model"), *KEY, "label",
                        F.lit(run.train_share).alias("score"),
                        F.lit(run.majority_class).alias("prediction"))


def _runs(spark, tables_dir, tasks=None, **kw) -> list[TaskRun]:
    data = ReviewData(spark, tables_dir)
    tasks = tasks or TASKS
    examples = counted_examples(data, tasks)
    return [run_task(spark, tables_dir, t, data=data, examples=examples, **kw) for t in tasks]


def _union(dfs: list[DataFrame]) -> DataFrame:
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def _fit_job(spark, tables_dir, name: str) -> DataFrame:
    runs = _runs(spark, tables_dir, model_names=[name])
    for run in runs:
        save_dir = scratch_path(spark, f"{run.task}-{name}")
        models.save_model(run.model(name), save_dir)
    return _union([r.scored.filter(F.col("model") == name).drop("model") for r in runs])


def fit_logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows of both tasks scored by a logistic regression; the model folder is saved."""
    return _fit_job(spark, tables_dir, "logistic_regression")


def fit_decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows of both tasks scored by a depth-5 decision tree; model saved."""
    return _fit_job(spark, tables_dir, "decision_tree")


def fit_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows of both tasks scored by a 20-tree random forest; model saved."""
    return _fit_job(spark, tables_dir, "random_forest")


def predict_scores(spark: SparkSession, tables_dir: str,
                   model_name: str = "logistic_regression") -> DataFrame:
    """Every labelled review of both tasks, training and test, scored by the task's model."""
    data = ReviewData(spark, tables_dir)
    examples = counted_examples(data, TASKS)
    out = []
    for task in TASKS:
        run = run_task(spark, tables_dir, task, model_names=[model_name], data=data, examples=examples)
        rows = models.feature_rows(run.fitted.feature_model, models.examples(examples, task),
                                   [*KEY, "is_train", "label"])
        keep = [F.lit(task).alias("task"), *KEY, "is_train", F.col("label").cast("int").alias("label")]
        out.append(models.score(run.fitted.classifiers[model_name], rows, keep))
    return _union(out)


def model_roundtrip(spark: SparkSession, tables_dir: str,
                    model_name: str = "logistic_regression") -> DataFrame:
    """Scores of the test rows before saving and after loading the model folder."""
    out = []
    for run in _runs(spark, tables_dir, model_names=[model_name]):
        path = models.save_model(run.model(model_name), scratch_path(spark, f"roundtrip-{run.task}"))
        reloaded = models.load_model(path)
        before = run.scored.filter(F.col("model") == model_name) \
            .select("task", *KEY, F.col("score").alias("score_before"))
        test = _labelled_examples(ReviewData(spark, tables_dir), run.task) \
            .filter(~F.col("is_train"))
        after = models.score(reloaded, test, KEY).select(*KEY, F.col("score").alias("score_after"))
        out.append(before.join(after, KEY))
    return _union(out)


def _all_scored(spark, tables_dir) -> tuple[list[TaskRun], DataFrame]:
    runs = _runs(spark, tables_dir)
    return runs, _union([r.scored for r in runs])


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True and false positives and negatives of each task's three models."""
    _, scored = _all_scored(spark, tables_dir)
    return metrics.confusion_counts(scored, ["task", "model"])


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test accuracy of each task's three models, with the majority-class accuracy."""
    runs, scored = _all_scored(spark, tables_dir)
    counts = metrics.confusion_counts(scored, ["task", "model"])
    majority = spark.createDataFrame([(r.task, r.majority_class) for r in runs],
                                     "task string, majority_class int")
    test_share = scored.groupBy("task", "model").agg(F.avg("label").alias("p1"))
    out = counts.join(test_share, ["task", "model"]).join(F.broadcast(majority), "task")
    maj_acc = F.when(F.col("majority_class") == 1, F.col("p1")).otherwise(1 - F.col("p1"))
    return out.select("task", "model", "n", metrics.accuracy_col().alias("accuracy"),
                      maj_acc.cast("double").alias("majority_accuracy"))


def f1_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive-class, negative-class and support-weighted F1 of each model."""
    _, scored = _all_scored(spark, tables_dir)
    counts = metrics.confusion_counts(scored, ["task", "model"])
    return counts.select("task", "model", metrics.f1_col().alias("f1"),
                         metrics.f1_negative_col().alias("f1_negative"),
                         metrics.f1_weighted_col().alias("f1_weighted"))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact area under the ROC curve of each model."""
    _, scored = _all_scored(spark, tables_dir)
    return metrics.curve_areas(scored, ["task", "model"]).select("task", "model", "roc_auc")


def pr_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact area under the precision-recall curve of each model."""
    _, scored = _all_scored(spark, tables_dir)
    return metrics.curve_areas(scored, ["task", "model"]).select("task", "model", "pr_auc")


def _ranked(table: DataFrame) -> DataFrame:
    w = Window.partitionBy("task").orderBy(F.col("pr_auc").desc_nulls_last(), F.col("model"))
    return table.withColumn("rank", F.row_number().over(w))


def compare_models(spark: SparkSession, tables_dir: str, tasks: list[str] | None = None) -> DataFrame:
    """The three classifiers and the majority baseline of each task, ranked by PR AUC."""
    runs = _runs(spark, tables_dir, tasks)
    scored = _union([r.scored for r in runs] + [majority_scored(r) for r in runs])
    return _ranked(metrics.all_metrics(scored, ["task", "model"]))


def compare_feature_sets(spark: SparkSession, tables_dir: str,
                         model_name: str = "logistic_regression",
                         tasks: list[str] | None = None) -> DataFrame:
    """One refit per feature set: what text adds to metadata, and what is left
    without the columns the label is computed from."""
    data = ReviewData(spark, tables_dir)
    tasks = tasks or TASKS
    examples = counted_examples(data, tasks, models.FEATURE_SETS)
    parts = []
    for task in tasks:
        for fs in models.FEATURE_SETS:
            run = run_task(spark, tables_dir, task, fs, [model_name], data=data, examples=examples)
            parts.append(run.scored.withColumn("feature_set", F.lit(fs)))
    scored = _union(parts)
    by = ["task", "model", "feature_set"]
    return metrics.all_metrics(scored, by).select(*by, "n", "accuracy", "f1", "roc_auc", "pr_auc")


def fake_detection_leak_free(spark: SparkSession, tables_dir: str,
                             model_name: str = "logistic_regression") -> DataFrame:
    """Fake-review detection from price and review text only, without the vote and
    verified columns the label is computed from."""
    run = run_task(spark, tables_dir, "fake", "leak_free", [model_name])
    return run.scored.select(*KEY, "label", "score", "prediction")


def _task_job(spark, tables_dir, task, report_writer, output_dir=None) -> DataFrame:
    run = run_task(spark, tables_dir, task)
    output_dir = output_dir or scratch_path(spark, f"{task}-task")
    for name in models.MODEL_NAMES:
        models.save_model(run.model(name), f"{output_dir}/models/{name}")
    table = metrics.all_metrics(run.scored, ["model"]).select(
        "model", "n", "accuracy", "f1", "f1_weighted", "roc_auc", "pr_auc")
    table = table.checkpoint()
    report_writer(table, f"{output_dir}/report")
    return table


def fake_review_detection(spark: SparkSession, tables_dir: str,
                          output_dir: str | None = None) -> DataFrame:
    """Whole fake-review task: three classifiers on metadata plus review text,
    evaluated on the test split; models saved and the results report written."""
    return _task_job(spark, tables_dir, "fake", reports.write_metrics_report, output_dir)


def sentiment_classification(spark: SparkSession, tables_dir: str,
                             output_dir: str | None = None) -> DataFrame:
    """Whole sentiment task on price, votes and verified flag; rating 3 is no example."""
    return _task_job(spark, tables_dir, "sentiment", reports.write_metrics_report, output_dir)
