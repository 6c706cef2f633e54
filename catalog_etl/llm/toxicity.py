"""Toxicity of documents by a chain of linear classifiers, one category after another.

The categories are insults, contempt and, last, toxicity as labelled. Labelled documents carry the
earlier categories where they are toxic and use a word of the category's list. Each model sees the
document's words and the probabilities of the categories before it. For training, those come from
models fitted without the document (out of fold), as they will be for new documents.

Null and empty texts have no words and get the chain's base rates. Documents with several labels are
toxic if one label says so; labels of no document and null labels are ignored. Rows with equal ids
are scored each on its own; other columns are not read. Without labelled documents every probability is
0, and a table without documents gives no rows. Whole texts are read, however long.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_etl.llm.tables import written

#: Common English words of insult and of contempt, with which toxic documents are told apart for training.
INSULTS = ["idiot", "moron", "stupid", "dumb", "fool", "clown", "loser", "jerk", "imbecile", "liar"]
CONTEMPT = ["trash", "scum", "worthless", "pathetic", "disgusting", "garbage", "filth", "vermin", "useless", "vile"]
CATEGORIES = {"insult": INSULTS, "contempt": CONTEMPT, "toxic": None}
FOLDS = 3
#: Words the models look at: those whose use differs most between toxic and other labelled documents.
VOCABULARY = 2_000
TRAINING_ROWS = 20_000
START_LETTERS = 5


def words(text: Column) -> Column:
    """Distinct lower-case words, and the beginnings that longer ones share with their compounds and inflections."""
    whole = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+"))
    starts = F.transform(whole, lambda word: F.concat(F.substring(word, 1, START_LETTERS), F.lit("-")))
    return F.array_distinct(F.concat(whole, starts))


def telling_words(rows: DataFrame) -> list[str]:
    """The words of labelled documents whose shares of toxic and of other documents differ most."""
    toxic, n = rows.agg(F.sum("is_toxic"), F.count(F.lit(1))).first()
    toxic, other = max(toxic or 0, 1), max(n - (toxic or 0), 1)
    counts = rows.select(F.explode("words").alias("word"), "is_toxic").groupBy("word")
    used = counts.agg(F.sum("is_toxic").alias("toxic"), F.count(F.lit(1)).alias("n")).where("n >= 3 and word != ''")
    contrast = F.abs(F.col("toxic") / toxic - (F.col("n") - F.col("toxic")) / other)
    return [r["word"] for r in used.orderBy(contrast.desc(), "word").limit(VOCABULARY).collect()]


def with_probability(model: LogisticRegressionModel, rows: DataFrame, earlier: list[str], category: str) -> DataFrame:
    """Adds the model's probability of a category, given those of the earlier ones."""
    joined = VectorAssembler(inputCols=["words_vector", *earlier], outputCol="features").transform(rows)
    scored = model.transform(joined).withColumn(category, vector_to_array("probability")[1])
    return scored.drop("features", "rawPrediction", "probability", "prediction")


def fitted(rows: DataFrame, earlier: list[str], category: str) -> LogisticRegressionModel:
    joined = VectorAssembler(inputCols=["words_vector", *earlier], outputCol="features").transform(rows)
    # Both outcomes weigh the same in total, however rare one is, so that 0.5 is the limit between them.
    share = min(max(rows.agg(F.avg(f"is_{category}")).first()[0] or 0.0, 0.001), 0.999)
    joined = joined.withColumn("weight", F.when(F.col(f"is_{category}") == 1, 0.5 / share).otherwise(0.5 / (1 - share)))
    # Few words matter, so the penalty sets the weights of all others to zero.
    return LogisticRegression(
        labelCol=f"is_{category}", weightCol="weight", elasticNetParam=1.0, regParam=0.003, maxIter=25, standardization=False
    ).fit(joined)


def fit_chain(
    documents: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS
) -> tuple[CountVectorizerModel, list[LogisticRegressionModel]] | None:
    """The word counter and the chain's models, fitted to at most `most` labelled documents; None if there are none."""
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = known.orderBy(F.xxhash64("doc_id")).limit(most)
    rows = documents.select("doc_id", words(F.col("text")).alias("words")).join(F.broadcast(sample), "doc_id")
    rows = rows.withColumns(
        {
            f"is_{category}": (
                (F.col("toxic") > 0) & (F.arrays_overlap("words", F.array(*map(F.lit, terms))) if terms else F.lit(True))
            ).cast("double")
            for category, terms in CATEGORIES.items()
        }
    )
    rows = written(rows.withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(FOLDS))), "labelled")
    if rows.isEmpty():
        return None
    counter = CountVectorizerModel.from_vocabulary(
        telling_words(rows) or ["-"], inputCol="words", outputCol="words_vector"
    ).setBinary(True)
    rows = counter.transform(rows).drop("words").coalesce(4)
    models, earlier = [], []
    for category in CATEGORIES:
        models.append(fitted(rows, earlier, category))
        if category != "toxic":
            parts = [
                with_probability(fitted(rows.where(F.col("fold") != k), earlier, category), rows.where(F.col("fold") == k), earlier, category)
                for k in range(FOLDS)
            ]
            joined = parts[0]
            for part in parts[1:]:
                joined = joined.unionByName(part)
            rows = written(joined, category).coalesce(4)
            earlier.append(category)
    return counter, models


def score_toxicity(documents: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """(doc_id, p_insult, p_contempt, p_toxic, toxic) of every document."""
    chain = fit_chain(documents, labels)
    if chain is None:
        return documents.select("doc_id", *[F.lit(0.0).alias(f"p_{c}") for c in CATEGORIES], F.lit(False).alias("toxic"))
    counter, models = chain
    rows = counter.transform(documents.select("doc_id", words(F.col("text")).alias("words"))).drop("words")
    earlier: list[str] = []
    for category, model in zip(CATEGORIES, models):
        rows = with_probability(model, rows, earlier, category)
        earlier.append(category)
    return rows.select(
        "doc_id", *[F.col(c).alias(f"p_{c}") for c in CATEGORIES], (F.col("toxic") >= threshold).alias("toxic")
    )
