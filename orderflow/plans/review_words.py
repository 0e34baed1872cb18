"""Which words of review comments go with negative scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions import pct, round_ratio
from orderflow.functions.sqltext import pct_sql
from orderflow.functions.text import without_accents
from orderflow.model import Tables


def review_terms(t: Tables, min_reviews: int = 1) -> DataFrame:
    """Per word of at least ``min_reviews`` reviews, how often it comes with a negative or positive score.

    Words are runs of letters regardless of case and accents, and count once per review. ``lift``
    compares a word's share of negative reviews with that of all reviews that have words.
    """
    columns = ["review_id", "review_score", "review_comment_title", "review_comment_message"]
    texts = t.reviews.select(*columns).filter("review_comment_title is not null or review_comment_message is not null").distinct()
    words = [F.regexp_extract_all(F.coalesce(without_accents(F.col(c)), F.lit("")), F.lit(r"\p{L}+"), 0) for c in columns[2:]]
    reviews = texts.select("review_score", F.array_distinct(F.concat(*words)).alias("terms")).filter(F.size("terms") > 0)
    negative = F.count_if(F.col("review_score") <= 2)
    everything = reviews.agg(F.count(F.lit(1)).alias("_all"), negative.alias("_all_negative"))
    terms = reviews.select("review_score", F.explode("terms").alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("reviews"), negative.alias("negative_reviews"), F.count_if(F.col("review_score") >= 4).alias("positive_reviews"))
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    return (terms.filter(F.col("reviews") >= min_reviews).join(everything)
            .select("term", "reviews", "negative_reviews", "positive_reviews", pct("negative_reviews", "reviews").alias("negative_pct"),
                    round_ratio(wide("negative_reviews") * wide("_all"), wide("reviews") * wide("_all_negative"), 2, wide=True).alias("lift"))
            .orderBy(F.col("lift").desc_nulls_last(), "term"))


REVIEW_TERMS_SQL = f"""
WITH r AS (SELECT DISTINCT review_id, review_score, review_comment_title AS a, review_comment_message AS b FROM reviews),
w AS (SELECT review_score, list_distinct(list_concat(regexp_extract_all(strip_accents(lower(coalesce(a, ''))), '\\p{{L}}+'),
                                                     regexp_extract_all(strip_accents(lower(coalesce(b, ''))), '\\p{{L}}+'))) AS terms FROM r),
k AS (SELECT * FROM w WHERE len(terms) > 0),
n AS (SELECT count(*) AS n, count(*) FILTER (WHERE review_score <= 2) AS bad FROM k),
t AS (SELECT term, count(*) AS reviews, count(*) FILTER (WHERE review_score <= 2) AS negative_reviews,
        count(*) FILTER (WHERE review_score >= 4) AS positive_reviews
      FROM (SELECT review_score, unnest(terms) AS term FROM k) GROUP BY term)
SELECT term, reviews, negative_reviews, positive_reviews, {pct_sql('negative_reviews', 'reviews')} AS negative_pct,
  CASE WHEN bad > 0 THEN CAST((2 * 100 * negative_reviews * n + reviews * bad) // (2 * reviews * bad) AS DOUBLE) / 100 END AS lift
FROM t, n ORDER BY lift DESC NULLS LAST, term
"""
