"""Social posts landed as JSON text lines: typed ingest with a quarantine, text extraction, and
the count of English climate posts per client label and hour of day.

Lines are parsed with an explicit schema. A line is valid when it is a JSON object; missing
fields and JSON nulls both read as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from eventide.functions.labels import CLIMATE_KEYWORDS, contains_any, hour_of_day, source_label
from eventide.session import job_folder
from eventide.sources.tables import read_stream, read_table
from eventide.streaming.runner import append_to_table, await_all, latest_by_key, updates_to_table

POSTS = "post_lines"

POST_SCHEMA = StructType([
    StructField("id", LongType()), StructField("created_at", StringType()),
    StructField("text", StringType()), StructField("source", StringType()),
    StructField("user", StructType([StructField("id", LongType()),
                                    StructField("lang", StringType())]))])

CREATED_AT_PATTERN = "MMM dd HH:mm:ss Z yyyy"


def is_json_object(value) -> F.Column:
    """True where the text parses as a JSON object (not an array, scalar or broken
    text, and nothing after the object)."""
    alone = F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1
    return F.json_object_keys(value).isNotNull() & F.coalesce(alone, F.lit(False))


def parse_posts(lines: DataFrame) -> DataFrame:
    """Valid lines with the parsed post as struct column ``post``."""
    return (lines.filter(is_json_object(F.col("value")))
            .withColumn("post", F.from_json("value", POST_SCHEMA)))


def created_at_ts(text) -> F.Column:
    """UTC timestamp of 'EEE MMM dd HH:mm:ss +0000 yyyy' (the weekday is skipped), else NULL."""
    return F.try_to_timestamp(F.substring(text, 5, 64), F.lit(CREATED_AT_PATTERN))


def typed_posts(lines: DataFrame) -> DataFrame:
    """seq, id, created_at, text, source, lang, user_id of every valid line."""
    p = parse_posts(lines)
    return p.select("seq", F.col("post.id").alias("id"),
                    created_at_ts(F.col("post.created_at")).alias("created_at"),
                    F.col("post.text").alias("text"), F.col("post.source").alias("source"),
                    F.col("post.user.lang").alias("lang"), F.col("post.user.id").alias("user_id"))


def json_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest post lines as a stream into a typed table and a quarantine of invalid lines."""
    base = job_folder(spark, "json_feed")
    stream = read_stream(spark, folder, POSTS)
    await_all([
        append_to_table(typed_posts(stream), f"{base}/posts", f"{base}/checkpoint/posts",
                        wait=False),
        append_to_table(stream.filter(~is_json_object(F.col("value"))).select("seq", "value"),
                        f"{base}/quarantine", f"{base}/checkpoint/quarantine", wait=False)])
    return spark.read.parquet(f"{base}/posts")


def post_texts(lines: DataFrame) -> DataFrame:
    """seq, text, one: every valid post with a text, any language."""
    p = parse_posts(lines).filter(F.col("post.text").isNotNull())
    return p.select("seq", F.col("post.text").alias("text"), F.lit(1).alias("one"))


def posts_text_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the text of every post, as a stream."""
    base = job_folder(spark, "posts_text_extract")
    append_to_table(post_texts(read_stream(spark, folder, POSTS)), f"{base}/out",
                    f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out")


def climate_counts(lines: DataFrame, lang: str = "en") -> DataFrame:
    """label, hour, n: English posts mentioning a climate phrase per client label and hour."""
    p = parse_posts(lines)
    kept = p.filter((F.col("post.user.lang") == lang) & F.col("post.text").isNotNull()
                    & contains_any(F.col("post.text")) & F.col("post.created_at").isNotNull())
    return (kept.select(source_label(F.col("post.source")).alias("label"),
                        hour_of_day(F.col("post.created_at")).alias("hour"))
            .groupBy("label", "hour").agg(F.count(F.lit(1)).alias("n")))


def posts_by_source_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Count English climate posts per client label and hour of day, as a streaming aggregate."""
    base = job_folder(spark, "posts_by_source_hour")
    updates_to_table(climate_counts(read_stream(spark, folder, POSTS)), f"{base}/updates",
                     f"{base}/checkpoint")
    return latest_by_key(spark, f"{base}/updates", ["label", "hour"])


_VALID = "json_valid(value) AND json_type(value) = 'OBJECT'"

JSON_FEED_SQL = f"""
SELECT seq, CAST(value->>'id' AS BIGINT) AS id,
       try_strptime(value->>'created_at', '%a %b %d %H:%M:%S +0000 %Y')::TIMESTAMPTZ AS created_at,
       value->>'text' AS text, value->>'source' AS source, value->'user'->>'lang' AS lang,
       CAST(value->'user'->>'id' AS BIGINT) AS user_id
FROM post_lines WHERE {_VALID}
"""

POSTS_TEXT_EXTRACT_SQL = f"""
SELECT seq, value->>'text' AS text, 1 AS one FROM post_lines WHERE {_VALID} AND value->>'text' IS NOT NULL
"""

POSTS_BY_SOURCE_HOUR_SQL = f"""
WITH p AS (SELECT value->>'text' AS text, value->>'source' AS source, value->>'created_at' AS created_at,
                  value->'user'->>'lang' AS lang FROM post_lines WHERE {_VALID}),
k AS (SELECT *, lower(source) AS s FROM p WHERE lang = 'en' AND text IS NOT NULL AND created_at IS NOT NULL
      AND regexp_matches(lower(text), 'global warming|pollution|save earth|temperature increase|weather change|climate|co2|air quality|dust|carbondioxide|greenhouse|ozone|methane|sealevel|sea level'))
SELECT CASE WHEN source IS NULL THEN ''
            WHEN s LIKE '%ipad%' OR s LIKE '%iphone%' THEN 'AppleMobile'
            WHEN s LIKE '%mac%' THEN 'AppleMac' WHEN s LIKE '%android%' THEN 'Android'
            WHEN s LIKE '%blackberry%' THEN 'BlackBerry' WHEN s LIKE '%web%' THEN 'Web' ELSE 'Other' END AS label,
       split_part(split_part(created_at, ' ', 4), ':', 1) || 'th hour' AS hour, COUNT(*) AS n
FROM k GROUP BY ALL
"""


# ---------------------------------------------------------------- rising words

def rising_words(posts: DataFrame, top: int = 10, lang: str = "en") -> DataFrame:
    """day, rank, word, posts, before, rise: the words that gained most posts over the day before, among
    posts in ``lang`` about the climate. A post sent again counts once."""
    about = posts.filter((F.col("lang") == lang) & F.col("created_at").isNotNull() & contains_any(F.col("text")))
    own = F.coalesce(F.col("id").cast("string"), F.concat(F.lit("row "), "seq"))
    once = about.groupBy(own).agg(F.min_by(F.struct("created_at", "text"), "seq").alias("p"))
    words = F.array_distinct(F.filter(F.split(F.lower("p.text"), "[ \t\r\n]+"), lambda w: w != ""))
    daily = (once.select(F.to_date("p.created_at").alias("day"), F.explode(words).alias("word"))
             .groupBy("day", "word").agg(F.count("*").alias("posts")))
    last = Window.partitionBy("word").orderBy("day")
    before = F.when(F.lag("day").over(last) == F.date_sub("day", 1), F.lag("posts").over(last)).otherwise(0)
    risen = daily.withColumn("before", before).withColumn("rise", F.col("posts") - F.col("before")).filter("rise > 0")
    order = Window.partitionBy("day").orderBy(F.desc("rise"), "word")
    return (risen.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("day", "rank", "word", "posts", "before", "rise"))


def post_trends(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The words that rose most from one day to the next among English posts about the climate."""
    return rising_words(typed_posts(read_table(spark, folder, POSTS)), top)


POST_TRENDS_SQL = f"""
WITH p AS (SELECT * FROM ({JSON_FEED_SQL}) WHERE lang = 'en' AND text IS NOT NULL AND created_at IS NOT NULL
           AND regexp_matches(lower(text), '{"|".join(CLIMATE_KEYWORDS)}')),
o AS (SELECT * FROM p QUALIFY id IS NULL OR ROW_NUMBER() OVER (PARTITION BY id ORDER BY seq) = 1),
w AS (SELECT DISTINCT seq, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day,
             unnest(regexp_split_to_array(lower(text), '[ \\t\\r\\n]+')) AS word FROM o),
n AS (SELECT day, word, COUNT(*) AS posts FROM w WHERE word <> '' GROUP BY day, word),
r AS (SELECT n.*, coalesce(b.posts, 0) AS before, n.posts - coalesce(b.posts, 0) AS rise
      FROM n LEFT JOIN n b ON b.word = n.word AND b.day = n.day - 1)
SELECT day, CAST(ROW_NUMBER() OVER (PARTITION BY day ORDER BY rise DESC, word) AS INTEGER) AS rank, word, posts, before, rise
FROM r WHERE rise > 0 QUALIFY rank <= 10
"""
