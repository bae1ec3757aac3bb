"""Storage form of decoded events, with quarantine for values that do not fit.

Team and match minute are stored in 0-255. A value outside that range is
not narrowed or wrapped (300 would silently become 44); the row is marked
``quarantined`` and kept out of the stored table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlens.functions import jsontext as J


def _in_byte(col: Column) -> Column:
    return col.between(0, 255)


def metadata_minute(metadata: Column) -> Column:
    """``metadata.minute`` when it is a JSON integer, else 0 (the client's match clock); -1 for one beyond 64 bits.

    A number too large for a decimal arrives as a double, whatever way it was written.
    """
    minute = J.field(F.try_parse_json(metadata), "minute")
    kind = J.json_type(minute)
    huge = kind.rlike(r"^DECIMAL\((19|[23]\d),0\)$") | ((kind == "DOUBLE") & (F.abs(F.try_variant_get(minute, "$", "double")) >= 1e38))
    return (F.when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.try_variant_get(minute, "$", "bigint"))
            .when(huge, F.lit(-1).cast("bigint")).otherwise(F.lit(0).cast("bigint")))


def conform_match_events(decoded: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Accepted decoded match events in stored form, with ``quarantined`` set for out-of-range values.

    ``carry`` names further decoded columns to keep (such as ``ts_imputed``).
    """
    acc = J.settle(decoded.where(F.col("reject_reason").isNull())
                   .withColumn("_minute", metadata_minute(F.col("metadata"))))
    minute = F.col("_minute")
    return acc.select(
        "topic", "partition", "offset", "event_id", "match_id", "event_type",
        F.col("team_id").try_cast("int").alias("team_id"),
        F.coalesce("player_id", F.lit("")).alias("player_id"),
        minute.try_cast("int").alias("game_minute"),
        F.coalesce("metadata", F.lit("{}")).alias("metadata"),
        "timestamp", F.to_date("timestamp").alias("event_date"),
        (~_in_byte(F.col("team_id")) | ~_in_byte(minute)).alias("quarantined"),
        *carry)


def conform_engagements(decoded: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Accepted decoded engagements in the 14-column stored form, quarantining minutes outside 0-255."""
    acc = decoded.where(F.col("reject_reason").isNull())
    return acc.select(
        "topic", "partition", "offset", "event_id", "match_id", "user_id", "session_id", "engagement_type",
        "engagement_subtype", "related_game_event_id",
        F.col("game_minute").try_cast("int").alias("game_minute"),
        "device_type", "platform", "country_code", "content",
        F.coalesce("metadata", F.lit("{}")).alias("metadata"),
        "timestamp", F.to_date("timestamp").alias("event_date"),
        (~_in_byte(F.col("game_minute"))).alias("quarantined"),
        *carry)
