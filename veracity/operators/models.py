"""Feature pipelines and classifiers for the two review tasks.

A saved model is one ``PipelineModel`` folder holding every fitted step: the
value defaults, the training-mean price, tokenizer, stop words, hashed term
counts, the document frequencies of the training rows, the assembler and the
classifier. It needs only cleaned, enriched reviews as input, so batch and
streaming scoring load the same folder.

A review's words are counted once, however many models, folds or feature sets
use them. Feature stages are fitted once on the training rows and the featurised
rows are written once, so the three classifiers share one pass of feature work.
Every optimiser step ships one number per column, so classifiers only see the
columns that vary between training rows: a hashed column that no training word
fills could never get a weight. Trees store every column of every row, so they
get the structured columns and the words that tell the classes apart; logistic
regression gets all words.
"""

from __future__ import annotations

from collections.abc import Hashable
from dataclasses import dataclass
from math import ceil

from pyspark import StorageLevel
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.feature import (IDF, HashingTF, Imputer, RegexTokenizer, SQLTransformer,
                                StopWordsRemover, UnivariateFeatureSelector,
                                VarianceThresholdSelector, VectorAssembler, VectorSlicer)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veracity.session import shared_root

TASK_LABELS = {"fake": "is_fake", "sentiment": "sentiment_label"}
MODEL_NAMES = ["logistic_regression", "decision_tree", "random_forest"]
FEATURE_SETS = ["structured", "text", "combined", "leak_free"]
DEFAULT_FEATURE_SET = {"fake": "combined", "sentiment": "structured"}
# Columns each task's label is computed from; 'leak_free' drops them.
LABEL_SOURCES = {"fake": ["votes_f", "verified_f"], "sentiment": []}
SEED = 42
# Width of the hashed term-count vector: wide enough that few words of a large vocabulary share a
# column, which would mix their weights and document frequencies.
DEFAULT_TEXT_FEATURES = 1 << 18
# Trees get a word if its weights would differ this rarely between the classes by chance.
TREE_WORD_P_VALUE = 0.05
# What one task of a tree or forest holds of its training rows, at most.
TREE_TASK_BYTES = 128 << 20

# Null-safe numeric inputs made inside the saved model, so scoring needs no
# separate preparation: missing votes count 0, a missing verified flag 0.0.
PREPARE_SQL = (
    "SELECT *, CAST(coalesce(helpful_vote, 0) AS DOUBLE) AS votes_f, "
    "CASE WHEN verified_purchase THEN 1.0D ELSE 0.0D END AS verified_f, "
    "coalesce(clean_text, '') AS text_f, CAST(price AS DOUBLE) AS price_d FROM __THIS__")

# Stages that learn nothing from other rows, and the columns that the fitted stages read from them.
ROW_STAGES = (SQLTransformer, RegexTokenizer, StopWordsRemover, HashingTF)
COUNTED_COLUMNS = ["price_d", "votes_f", "verified_f", "tf"]


@dataclass
class FeatureSpec:
    task: str
    feature_set: str
    stop_words: list[str]
    text_features: int = DEFAULT_TEXT_FEATURES

    def uses_text(self) -> bool:
        return self.feature_set in ("text", "combined", "leak_free")

    def vector_inputs(self) -> list[str]:
        structured = ["price_filled", "votes_f", "verified_f"]
        if self.feature_set == "structured":
            return structured
        if self.feature_set == "text":
            return ["tfidf"]
        if self.feature_set == "combined":
            return structured + ["tfidf"]
        if self.feature_set == "leak_free":
            dropped = set(LABEL_SOURCES[self.task])
            return [c for c in structured if c not in dropped] + ["tfidf"]
        raise ValueError(f"unknown feature set {self.feature_set!r}")


def feature_stages(spec: FeatureSpec) -> list:
    stages = [SQLTransformer(statement=PREPARE_SQL)]
    inputs = spec.vector_inputs()
    if "price_filled" in inputs:
        stages.append(Imputer(inputCols=["price_d"], outputCols=["price_filled"],
                              strategy="mean"))
    if spec.uses_text():
        stages += [
            RegexTokenizer(inputCol="text_f", outputCol="tokens", pattern=" ", gaps=True,
                           toLowercase=False, minTokenLength=1),
            StopWordsRemover(inputCol="tokens", outputCol="words", stopWords=spec.stop_words,
                             caseSensitive=True),
            HashingTF(inputCol="words", outputCol="tf", numFeatures=spec.text_features),
            IDF(inputCol="tf", outputCol="tfidf", minDocFreq=0),
        ]
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features"))
    return stages


def varying_columns(featurised: DataFrame):
    """A fitted stage from ``features`` to ``used_features``, the columns that vary between rows,
    and their positions in ``features``; column 0 if there are none."""
    selector = VarianceThresholdSelector(featuresCol="features", outputCol="used_features",
                                         varianceThreshold=0.0).fit(featurised)
    if selector.selectedFeatures:
        return selector, sorted(selector.selectedFeatures)
    return VectorSlicer(inputCol="features", outputCol="used_features", indices=[0]), [0]


def tree_columns(used_rows: DataFrame, used: list[int], spec: FeatureSpec) -> list[int]:
    """Positions in ``features`` that trees look at: every structured column, and the text
    columns that pass an analysis of variance between the classes; column 0 if there are none."""
    n_structured = len([c for c in spec.vector_inputs() if c != "tfidf"])
    selector = UnivariateFeatureSelector(featuresCol="used_features", labelCol="label",
                                         outputCol="tree_features", selectionMode="fpr")
    selector.setFeatureType("continuous").setLabelType("categorical")
    telling = selector.setSelectionThreshold(TREE_WORD_P_VALUE).fit(used_rows).selectedFeatures
    return sorted({*range(n_structured), *(used[i] for i in telling)}) or [0]


def classifier(name: str, seed: int = SEED, features_col: str = "features", **params):
    common = dict(featuresCol=features_col, labelCol="label")
    if name == "logistic_regression":
        return LogisticRegression(maxIter=params.get("maxIter", 100),
                                  regParam=params.get("regParam", 0.0), **common)
    if name == "decision_tree":
        return DecisionTreeClassifier(maxDepth=params.get("maxDepth", 5),
                                      maxBins=params.get("maxBins", 32), seed=seed, **common)
    if name == "random_forest":
        return RandomForestClassifier(numTrees=params.get("numTrees", 20),
                                      maxDepth=params.get("maxDepth", 5), seed=seed, **common)
    raise ValueError(f"unknown model {name!r}")


def examples(labelled: DataFrame, task: str) -> DataFrame:
    """Rows of the task with a label, the label as a double column ``label``."""
    label = TASK_LABELS[task]
    return (labelled.filter(F.col(label).isNotNull())
            .withColumn("label", F.col(label).cast("double")))


def counted_rows(df: DataFrame, spec: FeatureSpec, keep: list[str], keep_partitions: bool = False) -> DataFrame:
    """``keep`` columns, the structured values and, if ``spec`` uses text, the term counts of reviews,
    written to the shared folder. Rows that have them already are returned as they are.

    ``keep_partitions`` keeps Spark from merging small shuffle partitions. A forest draws its samples
    partition by partition, so they then don't depend on how large the rows are.
    """
    if "votes_f" in df.columns and ("tf" in df.columns or not spec.uses_text()):
        return df
    shared_root(df.sparkSession)
    counted = PipelineModel([s for s in feature_stages(spec) if isinstance(s, ROW_STAGES)]).transform(df)
    counted = counted.select(*keep, *(c for c in COUNTED_COLUMNS if c in counted.columns))
    if not keep_partitions:
        return counted.checkpoint()
    counted.persist(StorageLevel.MEMORY_AND_DISK)    # partitions of cached rows are not merged
    try:
        return counted.checkpoint()
    finally:
        counted.unpersist()


def fit_feature_model(train: DataFrame, spec: FeatureSpec) -> PipelineModel:
    """Fits the feature stages on training rows only; fails if no training price exists."""
    counted = counted_rows(train, spec, [])
    if "price_filled" in spec.vector_inputs():
        if counted.filter(F.col("price_d").isNotNull()).limit(1).count() == 0:
            raise ValueError("no training row has a price; the mean price is undefined")
    return PipelineModel([stage.fit(counted) if isinstance(stage, Estimator) else stage
                          for stage in feature_stages(spec)])


def feature_rows(feature_model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns and ``features`` of counted rows, written to the shared folder.

    Each task of an optimiser step or tree level would otherwise carry the feature stages, their
    document frequencies and a name for every vector column, which takes longer than the step.
    """
    shared_root(df.sparkSession)
    featurised = PipelineModel([s for s in feature_model.stages if not isinstance(s, ROW_STAGES)]).transform(df)
    described = featurised.schema["features"].metadata.get("ml_attr", {})
    unnamed = {"ml_attr": {"num_attrs": described["num_attrs"]}} if "num_attrs" in described else None
    return featurised.select(*keep, F.col("features").alias("features", metadata=unnamed)).checkpoint()


def tree_rows(rows: DataFrame, features_col: str, n_columns: int, n_trees: int = 20) -> DataFrame:
    """Labels and ``features_col``, in as many partitions as keep a task's share small.

    Trees hold a number for every column and tree of every row, however sparse its vector is.
    """
    rows = rows.select("label", features_col)
    parts = ceil(rows.count() * (4 * (n_columns + n_trees) + 100) / TREE_TASK_BYTES)
    return rows.repartition(parts) if parts > rows.rdd.getNumPartitions() else rows


@dataclass
class FittedModels:
    feature_model: PipelineModel
    models: dict[Hashable, PipelineModel]        # from cleaned reviews to scores
    classifiers: dict[Hashable, PipelineModel]   # from the feature model's output to scores


def fit_models(train: DataFrame, spec: FeatureSpec, names: list[str] | None = None,
               **params) -> FittedModels:
    """Fits the feature stages once, then each named classifier on the persisted features."""
    return fit_candidates(train, spec, {name: (name, params) for name in names or MODEL_NAMES})


def fit_candidates(train: DataFrame, spec: FeatureSpec,
                   candidates: dict[Hashable, tuple[str, dict]]) -> FittedModels:
    """As ``fit_models``, for classifiers given by name and parameters under keys of the caller's."""
    counted = counted_rows(train, spec, ["label"])
    feature_model = fit_feature_model(counted, spec)
    featurised = feature_rows(feature_model, counted, ["label"])
    before = {"regression": [], "tree": []}          # stages from features to a classifier's input
    inputs = {"regression": (featurised, "features")}
    if spec.uses_text():
        to_used, used = varying_columns(featurised)
        before["regression"] = [to_used]
        inputs["regression"] = to_used.transform(featurised), "used_features"
    classifiers = {}
    for key, (name, params) in candidates.items():
        kind = "regression" if name == "logistic_regression" else "tree"
        if kind not in inputs and spec.uses_text():
            columns = tree_columns(inputs["regression"][0], used, spec)
            to_tree = VectorSlicer(inputCol="features", outputCol="tree_features", indices=columns)
            before["tree"] = [to_tree]
            # Written once: every tree reads its rows several times.
            inputs["tree"] = tree_rows(to_tree.transform(featurised), "tree_features",
                                       len(columns)).checkpoint(), "tree_features"
        elif kind not in inputs:
            inputs["tree"] = tree_rows(featurised, "features", len(spec.vector_inputs())), "features"
        rows, features_col = inputs[kind]
        fitted = classifier(name, features_col=features_col, **params).fit(rows)
        classifiers[key] = PipelineModel([*before[kind], fitted])
    models = {key: PipelineModel(stages=[*feature_model.stages, *fitted.stages])
              for key, fitted in classifiers.items()}
    return FittedModels(feature_model, models, classifiers)


def score(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``score`` (class-1 probability) and ``prediction`` (score > 0.5)."""
    out = model.transform(df)
    # A tree that saw only class 0 gives no probability of class 1.
    s = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))
    return out.select(*keep, s.alias("score"),
                      (s > 0.5).cast("int").alias("prediction"))


def save_model(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
