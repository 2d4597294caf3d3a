"""Licence lookup: a text or line that is a known licence, up to spelling, is found by the digest of its canonical form."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings that count as equal.
SPELLINGS = {
    "licence": "license", "organisation": "organization", "favour": "favor", "merchantibility": "merchantability",
    "authorisation": "authorization", "acknowledgement": "acknowledgment", "copyright owner": "copyright holder", "http:": "https:",
}

# One-line notices.
NOTICES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.", "This project is licensed under the MIT License."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Released under the Apache License, Version 2.0."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", "Licensed under the GNU General Public License, version 3."],
    "GPL-2.0": ["Licensed under the GNU General Public License, version 2."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under CC BY-NC 4.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under CC BY 4.0."],
}

# Entire texts, one file for each licence.
TEXTS = Path(__file__).parent / "license_texts"

# Many copies leave out what some licences have after this line: how to apply them.
LAST_TERM = "END OF TERMS AND CONDITIONS"


# Lines with a year or a place for one after "copyright", and titles such as "The MIT License (MIT)".
LEFT_OUT = (r"(?m)^\W*copyright\W+(?:c\W+)?(?:[0-9]|year|yyyy).*$|^\W*all rights reserved\W*$"
            r"|^\W*(?:the )?(?:[\w-]+ ){1,2}license(?: \(\w+\))?\W*$")


def canonical(text: Column) -> Column:
    """Lower case, known spellings made equal, copyright lines left out, and words with single spaces between."""
    out = F.lower(text)
    for other, usual in SPELLINGS.items():
        out = F.replace(out, F.lit(other), F.lit(usual))
    out = F.regexp_replace(out, LEFT_OUT, "")
    return F.trim(F.regexp_replace(out, r"[^\p{L}\p{N}]+", " "))


def entire_texts() -> dict[str, list[str]]:
    """Each licence's text, and its text up to the last term where more follows."""
    found = {}
    for file in sorted(TEXTS.glob("*.txt")):
        text = file.read_text(encoding="utf-8")
        terms, last, more = text.partition(LAST_TERM)
        found[file.stem] = [text, *([terms, terms + last] if more else [])]
    return found


def known_licenses(spark: SparkSession, texts: dict[str, list[str]] | None = None) -> DataFrame:
    """Digests of the canonical forms of known licence texts: ``license``, ``size``, ``digest``."""
    known = [texts] if texts else [NOTICES, entire_texts()]
    rows = spark.createDataFrame([(k, t) for group in known for k, own in group.items() for t in own], "license string, text string")
    form = canonical(F.col("text"))
    return rows.select("license", F.length(form).alias("size"), F.sha2(form, 256).alias("digest")).dropDuplicates(["digest"])


def find_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Documents that are a known licence or have lines that are: ``doc_id``, ``license`` of the entire text (or null)
    and ``line_licenses``, the distinct licences of single lines.

    Null and empty texts and rows without a match are left out.  Repeated rows
    share one row, as do rows without ``doc_id``.  Other columns are ignored.
    """
    text = F.col("text")
    units = docs.select("doc_id", F.explode(F.concat(
        F.array(F.struct(F.lit(True).alias("entire"), text.alias("unit"))),
        F.transform(F.split(text, "\n"), lambda line: F.struct(F.lit(False).alias("entire"), line.alias("unit"))))).alias("u"))
    forms = units.select("doc_id", "u.entire", canonical(F.col("u.unit")).alias("form"))
    # Few forms have the length of a known one, so few are hashed.
    sizes = F.broadcast(known.select("size").distinct())
    hashed = forms.join(sizes, F.length("form") == F.col("size"), "left_semi").select("doc_id", "entire", F.sha2("form", 256).alias("digest"))
    found = hashed.join(F.broadcast(known.select("digest", "license")), "digest")
    return found.groupBy("doc_id").agg(
        F.min(F.when(F.col("entire"), F.col("license"))).alias("license"),
        F.sort_array(F.collect_set(F.when(~F.col("entire"), F.col("license")))).alias("line_licenses"))
