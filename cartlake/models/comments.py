"""Low-score classification and complaint topic modelling for review comments."""

import math
from datetime import date

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    asc,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    exp,
    explode,
    explode_outer,
    get,
    lit,
    log,
    monotonically_increasing_id,
    posexplode,
    sha2,
    size,
    unhex,
    when,
)

from cartlake.analytics.reviews import read_scored_comments
from cartlake.functions.dates import parse_timestamp
from cartlake.functions.numbers import fraction_where, zero_if_null
from cartlake.functions.orders import has_valid_score, is_low_score
from cartlake.functions.text import words
from cartlake.models.training import DEFAULT_CUTOFF, SEED, is_before
from cartlake.operators.frames import filter_not_null
from cartlake.operators.joins import join_lookup
from cartlake.operators.ranking import rank_rows
from cartlake.sources.parquet import read_table
from cartlake.sources.scratch import scratch_table
from cartlake.tables.entities import product_categories

OTHER_TOPIC = "other"

_MESSAGE_COLUMN = "review_comment_message"
_MIN_TERM_REVIEWS = 2
# Maximum LDA feature dimension. Term indices wrap around, so rare terms may collide with others.
_TOPIC_COLUMNS = 1 << 16


def predict_low_review_from_text(
    spark: SparkSession, source_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the probability of a score of 1 or 2 for each comment on or after the cutoff.

    The naive Bayes model uses only the full message text, so it also handles reviews without a
    score. Bigrams let it distinguish "not good" from "good". Term counts stay in a distributed
    table, so there is no limit on vocabulary size.
    """
    reviews = read_table(spark, source_dir, "order_reviews").filter(
        col(_MESSAGE_COLUMN) != ""
    )
    comments = reviews.select(
        "review_id",
        "order_id",
        when(has_valid_score(), is_low_score()).alias("is_low"),
        is_before(parse_timestamp("review_answer_timestamp"), cutoff).alias("is_past"),
        _MESSAGE_COLUMN,
    )
    train_df = filter_not_null(comments, "is_low").filter("is_past")
    test_df = comments.filter("NOT is_past")
    n_low, n_other = train_df.agg(count_if("is_low"), count_if(~col("is_low"))).first()
    prior_log_odds = math.log((n_low + 1) / (n_other + 1))

    hashed = test_df.withColumn("digest", unhex(sha2(_MESSAGE_COLUMN, 256)))
    messages = hashed.select("digest", _MESSAGE_COLUMN).distinct()
    term_scores = join_lookup(
        _explode_terms(messages), _term_log_odds(train_df), "term", "inner"
    )
    message_scores = term_scores.groupBy("digest").agg(
        F.sum("evidence").cast("double").alias("evidence")
    )
    probability = (1 / (1 + exp(-prior_log_odds - zero_if_null("evidence")))).alias(
        "low_probability"
    )
    return join_lookup(hashed, message_scores, "digest").select(
        "review_id", "order_id", "is_low", probability
    )


def _explode_terms(comments: DataFrame) -> DataFrame:
    """Explode comments to one row per distinct unigram or bigram `term`, dropping the message."""
    tokenized = comments.withColumn("words", words(_MESSAGE_COLUMN, min_length=2))
    with_bigrams = NGram(n=2, inputCol="words", outputCol="pairs").transform(tokenized)
    term = explode(array_union("words", "pairs"))
    return with_bigrams.withColumn("term", term).drop(_MESSAGE_COLUMN, "words", "pairs")


def _term_log_odds(labelled: DataFrame) -> DataFrame:
    """Compute each term's low-score log odds, as a decimal so that sums are order-independent."""
    count_exprs = count_if("is_low").alias("n_low"), count_if(~col("is_low")).alias(
        "n_other"
    )
    counts = scratch_table(_explode_terms(labelled).groupBy("term").agg(*count_exprs))
    smoothed_low = col("n_low") + 1
    smoothed_other = col("n_other") + 1
    baseline_odds = counts.agg(F.sum(smoothed_low) / F.sum(smoothed_other)).scalar()
    return counts.withColumn(
        "evidence",
        log(smoothed_low / smoothed_other / baseline_odds).cast("decimal(18,12)"),
    )


def review_complaint_topics(
    spark: SparkSession, source_dir: str, n_topics: int = 5, n_terms: int = 6
) -> DataFrame:
    """Extract LDA topics from low-scoring comments and compute their weight in each category.

    Returns one row per category and topic with the topic's `top_terms`, the category's complaint
    count in `n_reviews`, and the topic's mean `weight`. Weights sum to 1 within a category.
    A complaint counts once for each category in its order, or under null if there is none.

    The vocabulary is limited to terms found mostly in low-scoring reviews, which removes stop words
    in any language without a list. Complaints with no such term are assigned to topic 0, "other".
    """
    comments = scratch_table(
        read_scored_comments(spark, source_dir).select(
            monotonically_increasing_id().alias("comment_no"),
            "order_id",
            is_low_score().alias("is_low"),
            array_distinct(words(_MESSAGE_COLUMN)).alias("terms"),
        )
    )
    complaints, labels = _topic_mixtures(comments, n_topics, n_terms)
    order_topics = (
        complaints.select("order_id", posexplode("mixture").alias("topic_no", "weight"))
        .groupBy("order_id", "topic_no")
        .agg(count("*").alias("n_reviews"), F.sum("weight").alias("weight"))
    )
    items = read_table(spark, source_dir, "order_items")
    item_categories = join_lookup(
        items, product_categories(spark, source_dir), "product_id", "inner"
    )
    return (
        join_lookup(
            order_topics,
            item_categories.select("order_id", "category").distinct(),
            "order_id",
        )
        .groupBy(
            "category", "topic_no", get(lit(labels), "topic_no").alias("top_terms")
        )
        .agg(
            F.sum("n_reviews").alias("n_reviews"),
            (F.sum("weight") / F.sum("n_reviews")).alias("weight"),
        )
    )


def _topic_mixtures(
    comments: DataFrame, n_topics: int, n_terms: int
) -> tuple[DataFrame, list[str]]:
    """Return complaints with their topic `mixture`, and the topic labels, both indexed from 0."""
    complaints = comments.filter("is_low")
    vocabulary = _complaint_vocabulary(comments)
    if not (n_features := min(vocabulary.count(), _TOPIC_COLUMNS)):
        return complaints.withColumn("mixture", lit([1.0])), [OTHER_TOPIC]

    complaint_terms = complaints.select(
        "comment_no", "order_id", explode_outer("terms").alias("term")
    )
    feature_indices = collect_list((col("term_no") % n_features).cast("string")).alias(
        "slots"
    )
    indexed = (
        join_lookup(complaint_terms, vocabulary, "term")
        .groupBy("comment_no", "order_id")
        .agg(feature_indices)
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        [*map(str, range(n_features))], "slots", "features"
    )
    vectorized = vectorizer.transform(scratch_table(indexed))
    lda = LDA(
        k=n_topics, seed=SEED, maxIter=15, subsamplingRate=1.0, learningOffset=1.0
    )
    model = lda.fit(vectorized)

    # Label each feature with its most frequent term, whose `term_no` equals the feature index.
    top_indices = [
        topic.termIndices for topic in sorted(model.describeTopics(n_terms).collect())
    ]
    top_terms = vocabulary.filter(
        col("term_no").isin([index for indices in top_indices for index in indices])
    )
    term_by_index = dict(top_terms.select("term_no", "term").collect())
    labels = [
        " ".join(term_by_index[index] for index in indices) for indices in top_indices
    ]

    other_weight = array((size("slots") == 0).cast("double"))
    mixture = concat(other_weight, vector_to_array(col("topicDistribution")))
    return model.transform(vectorized).withColumn("mixture", mixture), [
        OTHER_TOPIC,
        *labels,
    ]


def _complaint_vocabulary(comments: DataFrame) -> DataFrame:
    """Select recurring terms whose low-score rate is at least midway between the base rate and 1.

    `term_no` is a zero-based index in descending order of frequency in low-scoring reviews.
    """
    is_low = col("is_low")
    base_rate = comments.agg(fraction_where(is_low)).scalar()
    term_stats = (
        comments.select(explode("terms").alias("term"), is_low)
        .groupBy("term")
        .agg(count_if(is_low).alias("n_low"), fraction_where(is_low).alias("low_share"))
        .filter(
            (col("n_low") >= _MIN_TERM_REVIEWS)
            & (col("low_share") >= (base_rate + 1) / 2)
        )
    )
    ranked = rank_rows(term_stats, [desc("n_low"), asc("term")])
    return ranked.selectExpr("term", "rank_no - 1 AS term_no")
