"""What viewers do across matches: whether they return, how well they predict, which groups they form, what excites them, and what they buy."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlens.operators.engagement import engagement_timeline
from pitchlens.operators.match import KEY_EVENT_FEED_SQL, key_event_feed


def fan_return_cohorts(ee: DataFrame) -> DataFrame:
    """Per week of first engagement, the share of viewers active again in each later week.

    Each viewer's weeks form a set, built from partial sets before the shuffle;
    it has at most one entry per week of the history. Weeks start on Monday.
    """
    week = F.date_trunc("week", "timestamp").cast("date")
    fans = ee.groupBy("user_id").agg(F.collect_set(week).alias("weeks")).withColumn("cohort_week", F.array_min("weeks"))
    active = (fans.select("cohort_week", F.explode("weeks").alias("week"))
              .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"))
              .agg(F.count("*").alias("active_users")))
    # Everyone is active in the week of their first engagement.
    everyone = F.max(F.when(F.col("weeks_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return active.select("cohort_week", "weeks_later", everyone.alias("cohort_users"), "active_users",
                         (100 * F.col("active_users") / everyone).alias("retention_pct"))


FAN_RETURN_COHORTS_SQL = """
WITH w AS (SELECT DISTINCT user_id, date_trunc('week', timestamp AT TIME ZONE 'UTC')::DATE AS week FROM engagement_events),
f AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY 1),
n AS (SELECT cohort_week, count(*) AS cohort_users FROM f GROUP BY 1)
SELECT cohort_week, ((week - cohort_week) / 7)::INT AS weeks_later, any_value(cohort_users) AS cohort_users,
       count(*) AS active_users, 100.0::DOUBLE * count(*) / any_value(cohort_users) AS retention_pct
FROM w JOIN f USING (user_id) JOIN n USING (cohort_week) GROUP BY 1, 2
"""


def match_highlights(me: DataFrame, ee: DataFrame, roster: DataFrame, factor: float = 2.0) -> DataFrame:
    """Stretches of match minutes with at least ``factor`` times the median engagement, and what set them off.

    The cause is the latest notable event from the minute before a stretch to
    its busiest minute. Engagements are counted per minute first, so all that
    follows works on at most 256 minutes of a match.
    """
    minutes = engagement_timeline(ee).withColumn("usual", F.median("engagements").over(Window.partitionBy("match_id")))
    in_order = Window.partitionBy("match_id").orderBy("game_minute")
    spikes = (minutes.where(F.col("engagements") >= factor * F.col("usual"))
              .withColumn("run", F.col("game_minute") - F.row_number().over(in_order)))
    peak = F.min_by(F.struct("game_minute", "engagements"), F.struct(-F.col("engagements"), F.col("game_minute")))
    runs = (spikes.groupBy("match_id", "run")
            .agg(F.min("game_minute").alias("start_minute"), F.max("game_minute").alias("end_minute"),
                 F.sum("engagements").alias("total"), peak.alias("peak"))
            .select("match_id", "start_minute", "end_minute", F.col("total").alias("engagements"),
                    F.col("peak.game_minute").alias("peak_minute"), F.col("peak.engagements").alias("peak_engagements")))
    latest = F.max(F.struct("timestamp", "event_id", "event_type", "player_name"))
    events = (key_event_feed(me, roster).groupBy("match_id", "game_minute").agg(latest.alias("event"))
              .select(F.col("match_id").alias("_match"), F.struct("game_minute", "event").alias("cause")))
    at = F.col("cause.game_minute")
    return (runs.join(events, (F.col("match_id") == F.col("_match")) & at.between(F.col("start_minute") - 1, F.col("peak_minute")), "left")
            .groupBy(*runs.columns).agg(F.max("cause").alias("cause"))
            .select(*runs.columns, "cause.event.event_id", "cause.event.event_type", "cause.event.player_name"))


MATCH_HIGHLIGHTS_SQL = f"""
WITH k AS ({KEY_EVENT_FEED_SQL}),
t AS (SELECT match_id, game_minute, count(*) AS n FROM engagement_events GROUP BY 1, 2),
u AS (SELECT match_id, median(n) AS usual FROM t GROUP BY 1),
s AS (SELECT *, game_minute - row_number() OVER (PARTITION BY match_id ORDER BY game_minute) AS run
      FROM t JOIN u USING (match_id) WHERE n >= 2 * usual),
r AS (SELECT match_id, min(game_minute) AS start_minute, max(game_minute) AS end_minute, sum(n)::BIGINT AS engagements,
             first(game_minute ORDER BY n DESC, game_minute) AS peak_minute, max(n) AS peak_engagements FROM s GROUP BY match_id, run)
SELECT r.*, c.event_id, c.event_type, c.player_name
FROM r LEFT JOIN LATERAL (
  SELECT event_id, event_type, player_name FROM k
  WHERE k.match_id = r.match_id AND k.game_minute BETWEEN r.start_minute - 1 AND r.peak_minute
  ORDER BY k.game_minute DESC, k.timestamp DESC, event_id DESC, event_type DESC, player_name DESC LIMIT 1) c ON true
"""


def prediction_leaderboard(me: DataFrame, ee: DataFrame) -> DataFrame:
    """Rank viewers by exactly predicted final scores, then by rightly predicted outcomes.

    A viewer's first prediction for a match counts, if made before its end. Viewers with the same
    results are counted first, so ranks come from a short list of results and not from sorting all viewers.
    """
    goal = F.col("event_type") == "goal"
    results = me.groupBy(F.col("match_id").alias("_match")).agg(
        F.count_if(goal & (F.col("team_id") == 1)).alias("home"), F.count_if(goal & (F.col("team_id") == 2)).alias("away"),
        F.min(F.when(F.col("event_type") == "full_time", F.col("timestamp"))).alias("ended"))
    said = ee.where((F.col("engagement_type") == "prediction") & (F.col("engagement_subtype") == "score_prediction")
                    & F.col("content").rlike(r"\A[0-9]{1,2}-[0-9]{1,2}\z"))
    in_time = said.join(results, F.col("match_id") == F.col("_match")).where(F.col("ended").isNull() | (F.col("timestamp") < F.col("ended")))
    first = in_time.groupBy("user_id", "match_id", "home", "away").agg(F.min(F.struct("timestamp", "event_id", "content"))["content"].alias("content"))

    def goals(place: int) -> Column:
        return F.split_part("content", F.lit("-"), F.lit(place)).cast("int")

    home, away = goals(1), goals(2)
    exact = (home == F.col("home")) & (away == F.col("away"))
    outcome = F.signum(home - away) == F.signum(F.col("home") - F.col("away"))
    users = first.groupBy("user_id").agg(F.count("*").alias("predictions"), F.count_if(exact).alias("exact_scores"),
                                         F.count_if(outcome).alias("right_outcomes"))
    result = F.struct("exact_scores", "right_outcomes")
    levels = users.groupBy(result.alias("level")).agg(F.count("*").alias("users"))
    every = levels.agg(F.collect_list(F.struct("level", "users"))).scalar()
    better = F.aggregate(F.filter("every", lambda x: x["level"] > F.col("level")), F.lit(0).cast("bigint"), lambda n, x: n + x["users"])
    ranks = levels.withColumn("every", every).select("level", (better + 1).alias("rank"))
    return (users.join(F.broadcast(ranks), result == F.col("level"))
            .select("user_id", "predictions", "exact_scores", "right_outcomes", "rank"))


PREDICTION_LEADERBOARD_SQL = r"""
WITH m AS (SELECT match_id, count_if(event_type = 'goal' AND team_id = 1) AS home, count_if(event_type = 'goal' AND team_id = 2) AS away,
                  min(timestamp) FILTER (event_type = 'full_time') AS ended FROM match_events GROUP BY 1),
p AS (SELECT user_id, home, away, split_part(content, '-', 1)::INT AS h, split_part(content, '-', 2)::INT AS a
      FROM engagement_events JOIN m USING (match_id)
      WHERE engagement_type = 'prediction' AND engagement_subtype = 'score_prediction'
        AND regexp_full_match(content, '[0-9]{1,2}-[0-9]{1,2}') AND (ended IS NULL OR timestamp < ended)
      QUALIFY row_number() OVER (PARTITION BY user_id, match_id ORDER BY timestamp, event_id, content) = 1),
u AS (SELECT user_id, count(*) AS predictions, count_if(h = home AND a = away) AS exact_scores,
             count_if(sign(h - a) = sign(home - away)) AS right_outcomes FROM p GROUP BY 1)
SELECT *, rank() OVER (ORDER BY exact_scores DESC, right_outcomes DESC) AS rank FROM u
"""

#: What a viewer can do, and the column that counts it.
ACTIONS = {"reaction": "reactions", "comment": "comments", "video_action": "video_actions", "share": "shares",
           "prediction": "predictions", "click": "clicks"}


def viewer_segments(ee: DataFrame, segments: int = 5, rounds: int = 100) -> DataFrame:
    """Group viewers into segments by the shares of what they do.

    Viewers with the same shares are clustered as one point that weighs as much
    as there are of them, so they share a segment. With no more different
    profiles than ``segments``, each is a segment. The clustering reads the profiles
    once per round; only the segments' centres pass through the driver.
    """
    counts = (ee.where(F.col("engagement_type").isin(*ACTIONS)).groupBy("user_id")
              .agg(*(F.count_if(F.col("engagement_type") == kind).alias(name) for kind, name in ACTIONS.items())))
    total = sum((F.col(c) for c in ACTIONS.values()), F.lit(0))
    profile = F.array(*(F.col(c) / total for c in ACTIONS.values()))
    viewers = counts.withColumn("profile", profile)
    profiles = viewers.groupBy("profile").agg(F.count("*").cast("double").alias("users"))
    few = profiles.limit(segments + 1).select("profile").collect()
    if len(few) <= segments:
        known = ee.sparkSession.createDataFrame([(r.profile, n) for n, r in enumerate(sorted(few))], "profile array<double>, segment int")
    else:
        points = profiles.withColumn("features", array_to_vector("profile")).persist()
        model = KMeans(k=segments, maxIter=rounds, tol=1e-6, seed=1, initSteps=5, weightCol="users", predictionCol="segment").fit(points)
        known = model.transform(points).select("profile", "segment")
    return viewers.join(known, "profile").select("user_id", *ACTIONS.values(), "segment")


#: Engagement types that count as taking part, and clicks that may lead to a purchase.
TAKES_PART = ("reaction", "comment", "share", "prediction")
COMMERCIAL_CLICKS = ("ad_click", "merchandise", "ticket")


def commercial_funnel(ee: DataFrame) -> DataFrame:
    """Per match, how many viewers joined, then took part, then clicked an advert, merchandise or tickets.

    Each step must come after the earliest row that completed the one before.
    Only rows of the three steps are shuffled, once, by match and viewer; the
    counts per match are summed before their shuffle. Matches that nobody joined
    have no row.
    """
    kind, subtype = F.col("engagement_type"), F.col("engagement_subtype")
    step = (F.when((kind == "session") & (subtype == "join"), "join").when(kind.isin(*TAKES_PART), "engage")
            .when((kind == "click") & subtype.isin(*COMMERCIAL_CLICKS), "click"))
    viewer = Window.partitionBy("match_id", "user_id")

    def first(name: str, after: str | None = None) -> Column:
        in_order = F.col("timestamp") > F.col(after) if after else F.lit(True)
        return F.min(F.when((F.col("step") == name) & in_order, F.col("timestamp"))).over(viewer)

    steps = (ee.select("match_id", "user_id", "timestamp", step.alias("step")).where("step is not null")
             .withColumn("joined_at", first("join")).where("joined_at is not null")
             .withColumn("engaged_at", first("engage", after="joined_at")))
    viewers = steps.groupBy("match_id", "user_id").agg(
        F.max("engaged_at").isNotNull().alias("engaged"),
        F.coalesce(F.bool_or((F.col("step") == "click") & (F.col("timestamp") > F.col("engaged_at"))), F.lit(False)).alias("clicked"))
    return (viewers.groupBy("match_id")
            .agg(F.count("*").alias("joined"), F.count_if("engaged").alias("engaged"), F.count_if("clicked").alias("clicked"))
            .withColumns({"engaged_pct": 100 * F.col("engaged") / F.col("joined"), "clicked_pct": 100 * F.col("clicked") / F.col("joined")}))


COMMERCIAL_FUNNEL_SQL = """
WITH j AS (SELECT match_id, user_id, min(timestamp) AS joined_at FROM engagement_events
           WHERE engagement_type = 'session' AND engagement_subtype = 'join' GROUP BY 1, 2),
e AS (SELECT match_id, user_id, min(timestamp) AS engaged_at FROM engagement_events JOIN j USING (match_id, user_id)
      WHERE engagement_type IN ('reaction', 'comment', 'share', 'prediction') AND timestamp > joined_at GROUP BY 1, 2),
c AS (SELECT DISTINCT match_id, user_id, true AS clicked FROM engagement_events JOIN e USING (match_id, user_id)
      WHERE engagement_type = 'click' AND engagement_subtype IN ('ad_click', 'merchandise', 'ticket') AND timestamp > engaged_at)
SELECT match_id, count(*) AS joined, count(engaged_at) AS engaged, count(clicked) AS clicked,
       100.0::DOUBLE * count(engaged_at) / count(*) AS engaged_pct, 100.0::DOUBLE * count(clicked) / count(*) AS clicked_pct
FROM j LEFT JOIN e USING (match_id, user_id) LEFT JOIN c USING (match_id, user_id) GROUP BY 1
"""
