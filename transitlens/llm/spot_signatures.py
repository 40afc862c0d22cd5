"""Fingerprints of texts from spot signatures.

Common words are spread over any running text, so they mark spots in it. The
content words that follow a spot form a signature. A text's fingerprint is the
set of its signatures' hashes. Changes in one place leave the other signatures
as they are, and menus or captions, which have few common words, add little.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Frequent words of English, French, German and Spanish.
COMMON = "the of and to in is de la le les et des que der die und das el los y".split()
CHAIN = 2


def spots(text: Column, common: list[str] = COMMON, chain: int = CHAIN) -> Column:
    """The distinct signatures of a text column, hashed and in order.

    A spot is a common word, or a word that ends in a sign, which stands for the
    end of a sentence or cell. The start of the text counts as one, too. Each
    signature holds the next ``chain`` content words, or those that are left.
    """
    skipped = rf"(?:\s+(?:{'|'.join(common)})(?=\s))*+"
    after = rf"{skipped}\s+\S+" + rf"(?:{skipped}\s+\S+)?" * (chain - 1)
    spot = rf"(?<=\s)(?:(?:{'|'.join(common)})|\S*[^\p{{L}}\p{{N}}\s,])(?=({after}))"
    found = F.regexp_extract_all(F.concat(F.lit(" . "), F.lower(F.coalesce(text, F.lit("")))), F.lit(spot), F.lit(1))
    return F.sort_array(F.array_distinct(F.transform(found, lambda x: F.hash(x))))


def fingerprint(spots: Column) -> Column:
    """A set of signatures as text."""
    return F.array_join(spots, " ")


def likeness(a: Column, b: Column) -> Column:
    """The Jaccard similarity of two sets of signatures; two empty ones are alike."""
    common, both = F.size(F.array_intersect(a, b)), F.size(a) + F.size(b)
    return F.when(both == 0, 1.0).otherwise(common / (both - common))


def spot_documents(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, spots, fingerprint.

    Null and empty texts have no signatures and an empty fingerprint. Repeated
    rows stay, and columns other than doc_id and text are not looked at.
    """
    return (documents.select("doc_id", spots(F.col("text")).alias("spots"))
            .withColumn("fingerprint", fingerprint(F.col("spots"))))
