"""Learning from reviews with Spark ML: star sentiment from text, and stars from past ratings.

Both models hold out reviews whose id starts with A-H (every copy of an id
falls on the same side), train on the rest, and score the held-out rows.

* ``star_classifier``: tokens -> hashed term frequencies -> IDF -> logistic
  regression; a review is positive at 4 or 5 stars.
* ``rating_predictions``: a baseline of regularized user and business biases
  around the global mean, plus ALS latent factors fitted to what the baseline
  leaves; users or businesses unseen in training fall back to the baseline.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starfold.session import checkpoint_root

HELD_OUT = r"^[A-H]"
#: Reviews that one task learns from, at most about.
TASK_ROWS = 20_000


def is_held_out(review_id: Column) -> Column:
    return review_id.rlike(HELD_OUT)


def rated(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("stars").between(1, 5))


# ------------------------------------------------------------ text -> sentiment

def spread(df: DataFrame) -> DataFrame:
    """Spread rows over every core, and over more tasks the more rows there are, when they arrive in fewer partitions."""
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // TASK_ROWS))
    return df.repartition(tasks) if df.rdd.getNumPartitions() < tasks else df


def text_features(num_features: int) -> PipelineModel:
    """Words and word pairs of the lower-cased text, hashed into two blocks of ``num_features``."""
    return PipelineModel(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[\s.,;!?]+", toLowercase=True),
        NGram(n=2, inputCol="words", outputCol="bigrams"),
        HashingTF(inputCol="words", outputCol="tf1", numFeatures=num_features),
        HashingTF(inputCol="bigrams", outputCol="tf2", numFeatures=num_features),
        VectorAssembler(inputCols=["tf1", "tf2"], outputCol="tf"),
    ])


def star_classifier(facts: DataFrame, num_features: int = 1 << 14, iterations: int = 30) -> DataFrame:
    """p_positive for each held-out review with non-blank text, from a model fitted on the rest.

    The training text is featurized once and kept (memory, then disk) for the
    IDF pass and every optimizer round, instead of being tokenized again for
    each of them.
    """
    rows = (rated(facts).where(F.coalesce(F.trim("text"), F.lit("")) != "")
            .select("review_id", "text", (F.col("stars") >= 4).cast("double").alias("label")))
    train = rows.where(~is_held_out(F.col("review_id")))
    test = rows.where(is_held_out(F.col("review_id")))
    features = text_features(num_features)
    train_tf = (features.transform(spread(train)).select("label", "tf")
                .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        idf = IDF(inputCol="tf", outputCol="features", minDocFreq=2).fit(train_tf)
        model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=iterations,
                                   regParam=0.01).fit(idf.transform(train_tf))
    finally:
        train_tf.unpersist()
    scored = model.transform(idf.transform(features.transform(test)))
    return scored.select("review_id", vector_to_array("probability")[1].alias("p_positive"))


# ------------------------------------------------------------ ratings -> stars

def dense_index(values: DataFrame, column: str, buckets: int = 256) -> DataFrame:
    """Map each distinct value to an int 0..n-1 without a single-partition window.

    Values are hashed into ``buckets`` groups and numbered within each group;
    each group's offset is the running total of the group sizes, a list of
    ``buckets`` numbers.
    """
    distinct = values.select(column).where(F.col(column).isNotNull()).distinct()
    b = F.pmod(F.xxhash64(column), F.lit(buckets)).cast("int")
    numbered = distinct.withColumn("_b", b).withColumn(
        "_n", F.row_number().over(Window.partitionBy("_b").orderBy(column)) - 1)
    sizes = {r["_b"]: r["c"] for r in numbered.groupBy("_b").agg(F.count(F.lit(1)).alias("c")).collect()}
    offsets, total = [], 0
    for i in range(buckets):
        offsets.append(total)
        total += sizes.get(i, 0)
    start = F.array(*[F.lit(o) for o in offsets])[F.col("_b")]
    return numbered.select(column, (start + F.col("_n")).cast("int").alias(f"{column}_ix"))


def rating_predictions(facts: DataFrame, rank: int = 8, reg: float = 0.1, bias_reg: float = 5.0,
                       iterations: int = 15, seed: int = 7) -> DataFrame:
    checkpoint_root(facts.sparkSession)
    # the rated rows feed the mean, both bias passes, the id indexes and ALS: derive them once
    rows = (rated(facts).select("review_id", "user_id", "business_id", F.col("stars").cast("double").alias("r"))
            .persist(StorageLevel.MEMORY_AND_DISK))
    train = rows.where(~is_held_out(F.col("review_id")))
    test = rows.where(is_held_out(F.col("review_id")))
    mu = train.agg(F.avg("r")).first()[0]
    user_bias = train.groupBy("user_id").agg(
        (F.sum(F.col("r") - F.lit(mu)) / (F.count(F.lit(1)) + F.lit(bias_reg))).alias("bu"))
    with_bu = train.join(user_bias, "user_id")
    item_bias = with_bu.groupBy("business_id").agg(
        (F.sum(F.col("r") - F.lit(mu) - F.col("bu")) / (F.count(F.lit(1)) + F.lit(bias_reg))).alias("bi"))
    users = dense_index(train, "user_id")
    items = dense_index(train, "business_id")
    residuals = (with_bu.join(item_bias, "business_id").join(users, "user_id").join(items, "business_id")
                 .select("user_id_ix", "business_id_ix",
                         (F.col("r") - F.lit(mu) - F.col("bu") - F.col("bi")).alias("e")))
    als = ALS(rank=rank, regParam=reg, maxIter=iterations, userCol="user_id_ix", itemCol="business_id_ix",
              ratingCol="e", coldStartStrategy="nan", seed=seed)
    model = als.fit(residuals)
    scored = (test.join(user_bias, "user_id", "left").join(item_bias, "business_id", "left")
              .join(users, "user_id", "left").join(items, "business_id", "left"))
    pairs = (scored.where(F.col("user_id_ix").isNotNull() & F.col("business_id_ix").isNotNull())
             .select("user_id_ix", "business_id_ix").distinct())
    factors = model.transform(pairs).select("user_id_ix", "business_id_ix", F.col("prediction").alias("f"))
    scored = scored.join(factors, ["user_id_ix", "business_id_ix"], "left")
    factor = F.when(F.isnan("f"), F.lit(0.0)).otherwise(F.coalesce("f", F.lit(0.0)))
    raw = F.lit(mu) + F.coalesce("bu", F.lit(0.0)) + F.coalesce("bi", F.lit(0.0)) + factor
    # written to the checkpoint folder, so the cached rows can be released
    out = scored.select("review_id", "user_id", "business_id",
                        F.least(F.lit(5.0), F.greatest(F.lit(1.0), raw)).alias("predicted")).checkpoint()
    rows.unpersist()
    return out
