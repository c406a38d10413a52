"""Count the words in a text column."""

from pyspark.sql import DataFrame

from chronocite.plans.rows import aggregate, repartition_if_underparallelized


def count_words(documents: DataFrame, column: str = "text") -> DataFrame:
    """Return ``(word, occurrences)``, splitting on spaces and line breaks with no normalization."""
    single_line_expr = rf"replace(replace(`{column}`, '\n', ' '), '\r', ' ')"
    words_df = repartition_if_underparallelized(documents).selectExpr(
        f"explode(split({single_line_expr}, ' ')) AS word"
    )
    return aggregate(words_df.where("word <> ''"), ["word"], occurrences="count(1)")
