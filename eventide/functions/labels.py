"""Text rules of the social-post jobs: climate keywords and client labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Climate phrases a post must contain (as lower-case substrings) to count.
CLIMATE_KEYWORDS = (
    "global warming", "pollution", "save earth", "temperature increase", "weather change",
    "climate", "co2", "air quality", "dust", "carbondioxide", "greenhouse", "ozone", "methane",
    "sealevel", "sea level",
)

# Client labels: the first rule whose words occur in the lower-cased source wins.
SOURCE_LABELS = (
    (("ipad", "iphone"), "AppleMobile"),
    (("mac",), "AppleMac"),
    (("android",), "Android"),
    (("blackberry",), "BlackBerry"),
    (("web",), "Web"),
)
OTHER_LABEL = "Other"
MISSING_LABEL = ""


def contains_any(text: Column, phrases=CLIMATE_KEYWORDS) -> Column:
    """True where lower-cased ``text`` contains any phrase; NULL text gives NULL (dropped by filters)."""
    low = F.lower(text)
    cond = F.lit(False)
    for phrase in phrases:
        cond = cond | low.contains(phrase)
    return cond


def source_label(source: Column, rules=SOURCE_LABELS) -> Column:
    """Label of a client string by the ordered rules; '' when the source is missing."""
    low = F.lower(source)
    expr = None
    for words, label in rules:
        cond = F.lit(False)
        for word in words:
            cond = cond | low.contains(word)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.when(source.isNull(), MISSING_LABEL).otherwise(expr.otherwise(OTHER_LABEL))


def hour_of_day(created_at: Column) -> Column:
    """'HHth hour' cut from the fourth space-separated token of a created_at text."""
    token = F.split_part(created_at, F.lit(" "), F.lit(4))
    return F.concat(F.split_part(token, F.lit(":"), F.lit(1)), F.lit("th hour"))
