"""Map event types to activity categories."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct

CODE = "Code Activity"
DISCUSSION = "Discussion"
SOCIAL = "Social / Attention"
OTHER = "Other"

# GitHub event types by category, for callers who have no category table of their own.
DEFAULT_TYPES = {
    CODE: (
        "PushEvent",
        "PullRequestEvent",
        "PullRequestReviewEvent",
        "PullRequestReviewCommentEvent",
        "CreateEvent",
        "DeleteEvent",
    ),
    DISCUSSION: (
        "IssuesEvent",
        "IssueCommentEvent",
        "CommitCommentEvent",
        "DiscussionEvent",
        "DiscussionCommentEvent",
    ),
    SOCIAL: (
        "WatchEvent",
        "ForkEvent",
        "MemberEvent",
        "PublicEvent",
        "SponsorshipEvent",
    ),
    OTHER: ("GollumEvent", "ReleaseEvent"),
}
EVENT_TYPES = tuple(
    event_type for types in DEFAULT_TYPES.values() for event_type in types
)

# Event types used by individual jobs. GitHub reports a star as a "watch".
PUSH = "PushEvent"
PULL_REQUEST = "PullRequestEvent"
STAR = "WatchEvent"
FORK = "ForkEvent"


def default_categories(spark: SparkSession) -> DataFrame:
    rows = [
        struct(lit(event_type).alias("event_type"), lit(category).alias("category"))
        for category, types in DEFAULT_TYPES.items()
        for event_type in types
    ]
    return spark.range(1).select(inline(array(*rows)))


def with_category(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Add the `category` of each row's `event_type`; unlisted and null types get "Other".

    `df` may be a stream. Spark broadcasts `categories` if it is small enough; otherwise, adaptive
    query execution splits the skewed partition of the most frequent type.
    """
    joined_df = df.join(
        categories.select("event_type", "category"), "event_type", "left"
    )
    return joined_df.select(
        *df.columns, coalesce("category", lit(OTHER)).alias("category")
    )


def get_category_predicates() -> dict[str, Column]:
    """Return four predicates on `category`, keyed by short name. Each row matches exactly one."""
    category = col("category")
    return {
        "code": category == CODE,
        "discussion": category == DISCUSSION,
        "social": category == SOCIAL,
        "other": ~category.isin(CODE, DISCUSSION, SOCIAL),
    }
