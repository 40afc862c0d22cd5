"""Quality rules for texts, evaluated in one Spark projection.

The rules are a table of measures with the least and most that a good text has.
They are compiled into a single condition; nothing leaves the JVM and nothing
is shuffled.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[ \t-\r]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

# Frequent words of languages in Latin script, which ordinary sentences can't do without: English, French, German,
# Spanish; Italian, Portuguese, Catalan, Romanian; Dutch, Afrikaans, Swedish, Danish and Norwegian, Icelandic; Polish,
# Czech and Slovak, Croatian and Slovene; Finnish, Estonian, Hungarian; Latvian, Lithuanian; Turkish, Albanian;
# Indonesian and Malay, Tagalog, Vietnamese, Swahili; Irish, Welsh, Basque.
STOP_WORDS = """
the of and to in is it for with as on by at that this be are was from have not or an
de la le les des et un une du en que qui pour dans est sur pas au par il
der die das und den von zu mit sich dem nicht ein eine als auch auf für ist im
el los las y del se por con una su para es al lo como más o pero
di che è e i della del per non sono gli nel da alla anche
os do da em um uma não com no na mais dos ao é
els amb però és als i și în cu nu pe care din mai este sau
het een van dat niet zijn op te voor met aan er maar ook nie wat vir
och att det som på är av för den inte till har og ikke til men af við ekki sem að
w z na nie się że do jest jak ale oraz od po za przez
a v je že s se si to jako byl ako sa bol k u da su za kao ali nije ki pa ter bil
ja on ei että oli mutta hän se kun myös ning see et oma ka
az és hogy nem egy meg is volt de csak
un ir ar no kas bet par tas kad yra su iš tai buvo
ve bir bu için ile çok ama gibi daha dhe të në një për me nga
yang dan di ini itu dengan untuk dari tidak pada ke ang ng sa mga ay na
và của là có không được một trong cho những các
ya na wa kwa ni katika za la kuwa
agus an na ar is yn y yr ac i o eta da ez bat
""".split()

# measure, least, most
THRESHOLDS = (
    ("words", 20, None),
    ("repeated_words", None, 0.3),  # share of the words in windows that come again
    ("word_length", 2, 12),  # mean, in code points
    ("symbols", None, 0.1),  # for each word
    ("stop_words", 0.05, None),  # share of the words; all of them in other scripts than Latin
    ("echoes", None, 0.3),  # share of the words that repeat the word before
    ("repeated_lines", None, 0.5),  # share of the lines with a word
)


def once(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column, size: Column) -> Column:
    """The number of words in windows of WINDOW words that the text holds twice or more."""
    starts = F.when(size >= WINDOW, F.sequence(F.lit(0), size - WINDOW)).otherwise(F.array().cast("array<int>"))

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda x, k: F.least(
            F.lit(WINDOW), F.coalesce(F.get(places, k + 1) - x, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def again(rows: Column) -> Column:
        same = F.filter(rows, lambda x, k: F.coalesce(F.get(rows, k - 1)["hash"] == x["hash"], F.lit(False))
                        | F.coalesce(F.get(rows, k + 1)["hash"] == x["hash"], F.lit(False)))
        return once(F.sort_array(F.transform(same, lambda x: x["at"])), covered)

    def count(hashes: Column) -> Column:
        rows = F.transform(hashes, lambda x, k: F.struct(x.alias("hash"), k.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(once(F.sort_array(rows), again))

    def windows(codes: Column) -> Column:
        return once(F.transform(starts, lambda i: F.xxhash64(*(F.get(codes, i + k) for k in range(WINDOW)))), count)

    return once(F.transform(words, lambda w: F.xxhash64(w)), windows)


def measure(documents: DataFrame) -> DataFrame:
    """Each document as a struct ``document``, with counts of its text.

    n_words; word_chars, the code points in words; n_symbols; n_foreign, the
    letters of other scripts than Latin; n_lines, the lines
    with a word; n_dup_lines, those equal to an earlier one; n_stop_words;
    n_echoes, the words that repeat the one before;
    n_repeat_words, see :func:`repeated_words`. A null text counts as empty.
    """
    text = F.coalesce("document.text", F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    rows = documents.select(F.struct("*").alias("document"))
    rows = rows.select("document", words.alias("words"), lines.alias("lines"),
                       F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
                       F.length(F.regexp_replace(text, r"[\x00-\x{24F}\P{L}\p{IsLatin}]+", "")).alias("n_foreign"))
    size = F.size("words")
    return rows.select(
        "document", "n_symbols", "n_foreign", size.cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.size(F.filter("words", lambda w, k: w == F.get("words", k - 1))).cast("long").alias("n_echoes"),
        repeated_words(F.col("words"), size).cast("long").alias("n_repeat_words"))


def passes(thresholds=THRESHOLDS) -> Column:
    """The rules as one condition on the counts of :func:`measure`."""
    n = F.greatest("n_words", F.lit(1))
    measures = {
        "words": F.col("n_words"),
        "repeated_words": F.col("n_repeat_words") / n,
        "word_length": F.col("word_chars") / n,
        "symbols": F.col("n_symbols") / n,
        "echoes": F.col("n_echoes") / n,
        "stop_words": F.when(2 * F.col("n_foreign") > F.col("word_chars"), 1.0).otherwise(F.col("n_stop_words") / n),
        "repeated_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    }
    bounds = [measures[name] >= least for name, least, _ in thresholds if least is not None]
    bounds += [measures[name] <= most for name, _, most in thresholds if most is not None]
    return reduce(operator.and_, bounds, F.lit(True))


def judge_documents(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, its counts, base_failed and kept.

    base_failed: fewer than 20 words, or over 30 % of them in repeated windows.
    kept: all rules hold. Null and empty texts fail; repeated rows stay; columns
    other than doc_id and text don't matter.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measure(documents.select("doc_id", "text")).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & passes()).alias("kept"), "n_lines", "n_stop_words", "n_echoes")


def good_documents(documents: DataFrame) -> DataFrame:
    """The documents that pass all rules, with all their columns.

    They are picked by exploding, as a filter would be pushed below the counts
    and work them out again for each rule.
    """
    good = F.explode(F.when(passes(), F.array("document"))).alias("document")
    return measure(documents).select(good).select("document.*")
