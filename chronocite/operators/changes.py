"""Apply a change feed of inserts, updates and withdrawals to paper publication dates."""

from pyspark.sql import DataFrame

from chronocite.plans.rows import aggregate, top_n_per_group


def get_earliest_dates(paper_dates: DataFrame) -> DataFrame:
    """Deduplicate to one ``(paper_id, pub_date)`` row per paper, with its earliest date or null."""
    return aggregate(paper_dates, ["paper_id"], pub_date="min(pub_date)")


def get_latest_changes(change_feed: DataFrame) -> DataFrame:
    """Return each paper's latest change by event time, then change id, ignoring arrival order."""
    return top_n_per_group(
        change_feed, ["paper_id"], "changed_at DESC, change_id DESC", 1
    ).drop("place")


def apply_changes(dates: DataFrame, change_feed: DataFrame) -> DataFrame:
    """Merge the feed into ``dates`` (one row per paper): delete withdrawals, upsert the rest."""
    latest_changes = get_latest_changes(change_feed)
    upserts = latest_changes.where("NOT withdrawn").select("paper_id", "pub_date")
    return dates.join(latest_changes, "paper_id", "anti").unionByName(upserts)
