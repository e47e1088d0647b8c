"""Column types shared by every stage.

Preferences and weights are exact decimals: a rating or bonus is held to four
decimal places, sums keep that scale, products of a weight and a seed weight
keep eight places, and scores are rounded once to two places.
"""

from pyspark.sql import types as T

#: one rating or bonus, rounded half-up to 4 places
RATING = T.DecimalType(12, 4)
#: rating + bonus of one entry
PREF = T.DecimalType(13, 4)
#: a matrix cell weight: a sum of preferences
WEIGHT = T.DecimalType(38, 4)
#: weight of an imported matrix cell (read from text)
IMPORTED_WEIGHT = T.DecimalType(24, 4)
#: weight a profile gives a chosen book
SEED_WEIGHT = T.DecimalType(12, 4)
#: a matrix cell weight to multiply by a seed weight, so that the product keeps all places
FACTOR = T.DecimalType(25, 4)
#: weight(a) * W[a, b] before summing
PARTIAL = T.DecimalType(38, 8)
#: a rounded score
SCORE = T.DecimalType(38, 2)

LIST_ENTRIES = T.StructType([
    T.StructField("list_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("note", T.StringType()),
    T.StructField("pref_a", T.DoubleType()),
    T.StructField("pref_b", T.DoubleType()),
    T.StructField("added_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
])

ENTRY = T.StructType([
    T.StructField("list_id", T.LongType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("pref", PREF),
])

MATRIX = T.StructType([
    T.StructField("item_a", T.StringType()),
    T.StructField("item_b", T.StringType()),
    T.StructField("weight", WEIGHT),
])

SEEDS = T.StructType([
    T.StructField("profile_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("seed_weight", SEED_WEIGHT),
])

RECOMMENDATIONS = T.StructType([
    T.StructField("profile_id", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("score", SCORE),
    T.StructField("name", T.StringType()),
])
