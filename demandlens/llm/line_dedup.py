"""Removal of passages that repeat across documents, by windows of lines and of words.

Every three consecutive lines are hashed together. So are runs of 26 words,
wherever lines begin and end: of every 26 neighbouring words, the one with the
smallest hash starts a run. Equal passages thus have runs in the same places,
and each passage of more than 50 words holds at least one. A window that occurs
more than once keeps its first occurrence; all later ones are removed, and
windows that overlap merge into one removed passage. Only built-in functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlens.llm.storage import stage

WINDOW = 3
RUN = 26
# A token is a word with the spaces or the line break after it. Blank lines and indents are tokens, too.
_TOKEN_START = r"(?<=\n)(?!\z)|(?<=[ \t\r])(?=[^ \t\r\n])"
_PLACE = 2**31 - 1


def _tokens(text: Column) -> Column:
    """The text in tokens, its last line closed by a line break."""
    return F.split(F.concat(text, F.lit("\n")), _TOKEN_START, -1)


def _filled_lines(text: Column, breaks: Column) -> Column:
    """The lines that are not blank, with the numbers of their first and last token."""
    lines = F.transform(F.split(text, "\n", -1), lambda line, i: F.struct(F.trim(line).alias("line"), F.when(i == 0, 0).otherwise(F.get(breaks, i - 1) + 1).alias("low"), F.get(breaks, i).alias("high")))
    return F.filter(lines, lambda x: x["line"] != "")


def _line_windows(filled: Column) -> Column:
    """One struct per window of lines: a 128-bit key, and its first and last token."""

    def window(i: Column) -> Column:
        line = [filled[i + k]["line"] for k in range(WINDOW)]
        return F.struct(F.xxhash64(*line).alias("key"), F.xxhash64(F.lit(1), *line).alias("check"), filled[i]["low"].alias("low"), filled[i + WINDOW - 1]["high"].alias("high"))

    return F.when(F.size(filled) >= WINDOW, F.transform(F.sequence(F.lit(0), F.size(filled) - WINDOW), window))


def _run_starts(ranks: Column) -> Column:
    """The places of the words with the smallest hash among ``RUN`` neighbours that a whole run follows."""
    smallest = F.transform(ranks, lambda _, i: F.when(i <= F.size(ranks) - 2 * RUN + 1, F.array_min(F.slice(ranks, i + 1, RUN)).bitwiseAND(F.lit(_PLACE)).cast("int")))
    return F.filter(F.array_distinct(smallest), lambda i: i.isNotNull())


def _word_windows(starts: Column, hashes: Column, places: Column) -> Column:
    """One struct per run of words, like those of the lines."""

    def window(i: Column) -> Column:
        run = F.slice(hashes, i + 1, RUN)
        return F.struct(F.xxhash64(run).alias("key"), F.xxhash64(F.lit(1), run).alias("check"), places[i].alias("low"), places[i + RUN - 1].alias("high"))

    return F.transform(starts, window)


def _windows(texts: DataFrame) -> DataFrame:
    """One row ``(id, text_key, key, check, low, high)`` per window of lines or words."""
    tokens = texts.select("id", "text_key", "text", _tokens(F.col("text")).alias("tokens"))
    words = F.transform("tokens", lambda token, i: F.struct(F.trim(token, F.lit(" \t\r\n")).alias("word"), i.alias("place")))
    words = F.transform(F.filter(words, lambda x: x["word"] != ""), lambda x: F.struct(F.xxhash64(x["word"]).alias("hash"), x["place"].alias("place")))
    breaks = F.filter(F.transform("tokens", lambda token, i: F.when(token.endswith("\n"), i)), lambda i: i.isNotNull())
    parts = tokens.select("id", "text_key", "text", words.alias("words"), breaks.alias("breaks"))
    ranks = F.transform("words", lambda x, i: F.shiftleft(x["hash"], 31).bitwiseOR(i.cast("long")))
    parts = parts.select("id", "text_key", _filled_lines(F.col("text"), F.col("breaks")).alias("filled"), F.col("words.hash").alias("hashes"), F.col("words.place").alias("places"), ranks.alias("ranks"))
    found = F.concat(F.coalesce(_line_windows(F.col("filled")), F.array()), _word_windows(_run_starts(F.col("ranks")), F.col("hashes"), F.col("places")))
    # The outer form keeps Spark from testing the array's size in a filter that would compute it again.
    return parts.select("id", "text_key", F.explode_outer(found).alias("w")).where("w is not null").select("id", "text_key", "w.*")


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row ``(id, text, n_lines, removed_lines)`` per document.

    Lines are compared without leading and trailing spaces; blank lines do not
    count, but go with a passage that encloses them. Words are compared without
    the spaces and line breaks around them, and go with those that follow. At
    either end of a passage found by its words, up to 25 words can stay. The
    first occurrence of a window is the one with the smallest id, then the first
    in the text. Every distinct word keeps at least its first copy. Documents
    with fewer than three filled lines and at most 50 words stay as they are,
    and a null text stays null. Rows equal in id and text are one document and
    each gets its row; a null id counts as the smallest id. Other columns are
    ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("text_key"))
    windows = stage(_windows(texts), "windows")
    place = F.struct("id", "text_key", "low")
    first = windows.groupBy("key", "check").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    first = stage(first.where("first <> last").select("key", "check", "first"), "repeated")
    later = windows.join(first, ["key", "check"]).where(place != F.col("first"))
    # Windows differ in length, so each counts as reaching as far as any before it.
    so_far = Window.partitionBy("id", "text_key").orderBy("low", "high").rowsBetween(Window.unboundedPreceding, 0)
    later = later.select("id", "text_key", "low", F.max("high").over(so_far).alias("high"))
    covered = later.groupBy("id", "text_key").agg(F.array_sort(F.collect_set(F.struct("low", "high"))).alias("covered"))
    covered = stage(covered.select(F.col("id").alias("covered_id"), F.col("text_key").alias("covered_key"), "covered"), "covered")

    # The covered passages grow with the documents, so they are merged at every size and never broadcast.
    joined = texts.join(covered.hint("merge"), F.col("id").eqNullSafe(F.col("covered_id")) & (F.col("text_key") == F.col("covered_key")), "left")
    joined = joined.withColumn("tokens", F.when(F.col("covered").isNotNull(), _tokens(F.col("text"))))
    tokens, gone = F.col("tokens"), F.col("covered")

    def kept(i: Column) -> Column:
        """The tokens between covered window i - 1 and covered window i."""
        begin = F.when(i == 0, 0).otherwise(F.get(gone, i - 1)["high"] + 1)
        end = F.coalesce(F.get(gone, i)["low"], F.size(tokens))
        return F.slice(tokens, begin + 1, F.greatest(end - begin, F.lit(0)))

    rest = F.when(gone.isNotNull(), F.flatten(F.transform(F.sequence(F.lit(0), F.size(gone)), kept)))
    out = joined.select("id", "text", gone, F.size(F.split("text", "\n", -1)).alias("n_lines"), rest.alias("rest"))
    open_line = F.coalesce(~F.get("rest", F.size("rest") - 1).endswith("\n"), F.lit(False))
    lines_left = F.size(F.filter("rest", lambda token: token.endswith("\n"))) + open_line.cast("int")
    return out.select(
        "id",
        F.when(gone.isNull(), F.col("text")).otherwise(F.regexp_replace(F.array_join("rest", ""), r"\n\z", "")).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(F.col("n_lines")).alias("n_lines"),
        F.when(gone.isNull(), 0).otherwise(F.col("n_lines") - lines_left).alias("removed_lines"),
    )
