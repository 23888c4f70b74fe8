"""A default `priority_rules` table for help desks that have not defined their own."""

from pyspark.sql import DataFrame, SparkSession

from ticketloom.sources.schemas import SCHEMAS

# Space-separated keywords by point value, shared by both profiles.
KEYWORDS_BY_POINTS = {
    3: "urgent asap immediately critical emergency today death",
    2: "cancel add change reschedule edit update delete missing",
    1: "delay tomorrow now problem help remove assistance support issue expire move",
}
PROFILES = ("batch", "serving")


def build_starter_rules(spark: SparkSession) -> DataFrame:
    """Build keyword rules for both profiles. Topic ids are model-specific, so add topic rules with `with_topic_points`."""
    rules = [
        (profile, keyword, None, points)
        for profile in PROFILES
        for points, keywords in KEYWORDS_BY_POINTS.items()
        for keyword in keywords.split()
    ]
    rules_with_ids = [(rule_id, *rule) for rule_id, rule in enumerate(rules, start=1)]
    return spark.createDataFrame(rules_with_ids, SCHEMAS["priority_rules"])
