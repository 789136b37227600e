"""Finding licence texts by the digest of their canonical form.

Two copies of a licence differ in case, punctuation, line breaks, copyright lines
and spellings that mean the same. With these evened out, equal digests mean equal
licences, so one hash join names the licence of any number of texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.license_texts import KNOWN_LICENSES

#: Spellings that mean the same in a licence, and the one that is kept.
SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authorisation": "authorization",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licence": "license",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "organisation": "organization",
    "per cent": "percent",
    "sub license": "sublicense",
    "whilst": "while",
    "wilful": "willful",
}
#: So many digests (about 100 bytes each) are sent to all tasks at most; more are joined by a shuffle.
BROADCAST_LICENSES = 50_000
#: What stands behind "copyright" in the prose of a licence, where a line may begin with it; else a holder does.
COPYRIGHT_PROSE = (
    "also|and|are|conventions?|disclaimers?|doctrines|holders?|if|in|including|infringement|interests?|laws?|licen[cs]es?|like|line|more|notices?|of|on|or"
    "|owners?|ownership|patent|permissions?|protection|resulting|statements?|the\\W+(?:software|library)|then|those|treaty"
)
#: Anything in a line but letters and digits of any script.
MARKS = r"[^\p{L}\p{N}\n]*"
#: A line that only says whose the rights are.
COPYRIGHT_LINE = rf"(?m)^{MARKS}(?:copyright\b(?![^\w©]*(?:{COPYRIGHT_PROSE})\b).*|(?:\(c\)|©).*|all rights reserved{MARKS})$"
#: Texts are compared by their digest only if they begin with so many words of a known one.
FIRST_WORDS = 3


def canonical_lines(text: Column) -> Column:
    """Lower-case words of each line with one space between, without copyright lines."""
    words = F.regexp_replace(F.regexp_replace(F.lower(text), COPYRIGHT_LINE, ""), r"[^\p{L}\p{N}\n]+", " ")
    return F.transform(F.split(words, "\n"), lambda line: F.trim(line))


def joined_lines(lines: Column) -> Column:
    return F.array_join(F.filter(lines, lambda line: line != ""), " ")


def one_spelling(words: Column) -> Column:
    for other, kept in SPELLINGS.items():
        words = F.replace(words, F.lit(other), F.lit(kept))
    return words


def first_words(words: Column) -> Column:
    """First words in one spelling, which makes one word of two at most."""
    return F.substring_index(one_spelling(F.substring_index(words, " ", 2 * FIRST_WORDS)), " ", FIRST_WORDS)


def license_digest(words: Column) -> Column:
    """Digest of canonical words in one spelling; null if there are none."""
    words = one_spelling(words)
    return F.when(words != "", F.sha2(words, 256))


def paragraphs(lines: Column) -> Column:
    """Canonical words of each run of two or more lines that are not blank."""
    runs = F.filter(F.split(F.array_join(lines, "\n"), "\n\n+"), lambda run: F.contains(run, F.lit("\n")))
    return F.transform(runs, lambda run: F.trim(F.translate(run, "\n", " ")))


def known_licenses(spark: SparkSession) -> DataFrame:
    """The licences and notices that come with the library: license_id, text."""
    return spark.createDataFrame(KNOWN_LICENSES, "license_id string, text string")


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """doc_id, license_id and notices of every document.

    license_id names the known licence that the whole text is, else it is null.
    notices lists the licences that the whole text, single lines or single
    paragraphs of it are, each once and sorted; a licence text may hold notices in
    its appendix. ``known`` has license_id and text; of licences with one canonical
    form the first by name counts. A null or empty text has neither. Each row is
    looked up by itself, also if its doc_id is null or repeated; other columns are
    left out.
    """
    words = known.select("license_id", joined_lines(canonical_lines(F.col("text"))).alias("words"))
    digests = words.select("license_id", first_words(F.col("words")).alias("begins"), license_digest(F.col("words")).alias("digest"))
    digests = digests.where("digest is not null").groupBy("begins", "digest").agg(F.min("license_id").alias("known_id"))
    few = digests.limit(BROADCAST_LICENSES + 1).collect()
    if len(few) <= BROADCAST_LICENSES:
        digests = F.broadcast(docs.sparkSession.createDataFrame(few, digests.schema))
    # one row per text first, so that its lines are made canonical once for all uses
    lines = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.explode(F.array(canonical_lines(F.coalesce("text", F.lit(""))))).alias("lines")
    )
    parts = F.concat(F.array(joined_lines(F.col("lines"))), F.filter("lines", lambda line: line != ""), paragraphs(F.col("lines")))
    parts = lines.select("row", "doc_id", F.posexplode(parts).alias("at", "part")).withColumn("begins", first_words(F.col("part")))
    # the whole text stays in any case, so that every row has a result
    begun = parts.join(digests.select("begins", F.lit(True).alias("begun")).distinct(), "begins", "left").where("at = 0 or begun")
    return (
        begun.withColumn("digest", F.when(F.col("begun"), license_digest(F.col("part"))))
        .join(digests.drop("begins"), "digest", "left")
        .groupBy("row")
        .agg(
            F.first("doc_id").alias("doc_id"),
            F.min(F.expr("if(at = 0, known_id, null)")).alias("license_id"),
            F.sort_array(F.collect_set("known_id")).alias("notices"),
        )
        .drop("row")
    )
