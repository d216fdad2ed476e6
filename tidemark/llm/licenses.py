"""License notices in texts, found by ordered signatures over the words of a text.

A signature is a regular expression that starts at a keyword. Only keywords that occur are
looked at, and only with their own signatures. Where found places overlap, one that lies
inside another is dropped; of equal places the signature listed first wins. Everything is
column expressions, in one pass and without a shuffle.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words are runs of letters, digits and all characters beyond ASCII.
NO_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Exact phrases that always carry a label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Licenses: label, first word, the words after it, and the versions that are told apart.
LICENSES = [
    ("agpl", "gnu", "affero general public licen[sc]e", ("1", "3")),
    ("lgpl", "gnu", "(?:lesser|library) general public licen[sc]e", ("2", "2 1", "3")),
    ("fdl", "gnu", "free documentation licen[sc]e", ("1 1", "1 2", "1 3")),
    ("gpl", "gnu", "general public licen[sc]e", ("1", "2", "3")),
    ("gpl", "gnu", "gpl", ("1", "2", "3")),
    ("agpl", "agpl", "", ("1", "3")),
    ("lgpl", "lgpl", "", ("2", "2 1", "3")),
    ("gpl", "gpl", "", ("1", "2", "3")),
    ("apache", "apache", "(?:software )?licen[sc]e", ("1 0", "1 1", "2", "2 0")),
    ("mpl", "mozilla", "public licen[sc]e", ("1 0", "1 1", "2 0")),
    ("epl", "eclipse", "public licen[sc]e", ("1 0", "2 0")),
    ("eupl", "european", "union public licen[sc]e", ("1 0", "1 1", "1 2")),
    ("cddl", "common", "development and distribution licen[sc]e", ("1 0", "1 1")),
    ("cpl", "common", "public licen[sc]e", ("1 0",)),
    ("artistic", "artistic", "licen[sc]e", ("1 0", "2 0")),
    ("afl", "academic", "free licen[sc]e", ("2 1", "3 0")),
    ("osl", "open", "software licen[sc]e", ("2 1", "3 0")),
    ("ofl", "sil", "open font licen[sc]e", ("1 0", "1 1")),
    ("odbl", "open", "database licen[sc]e", ("1 0",)),
    ("bsl", "boost", "software licen[sc]e", ("1 0",)),
    ("python", "python", "software foundation licen[sc]e", ("2",)),
    ("php", "php", "licen[sc]e", ("3 0", "3 01")),
    ("zpl", "zope", "public licen[sc]e", ("2 0", "2 1")),
    ("mspl", "microsoft", "public licen[sc]e", ()),
    ("msrl", "microsoft", "reciprocal licen[sc]e", ()),
    ("isc", "isc", "licen[sc]e", ()),
    ("zlib", "zlib", "(?:libpng )?licen[sc]e", ()),
    ("mit", "mit", "licen[sc]ed?", ()),
    ("bsd", "bsd", "(?:style )?licen[sc]ed?", ()),
    ("bsd-2", "bsd", "2 clause(?: licen[sc]e)?", ()),
    ("bsd-3", "bsd", "3 clause(?: licen[sc]e)?", ()),
    ("bsd-2", "simplified", "bsd licen[sc]e", ()),
    ("bsd-3", "revised", "bsd licen[sc]e", ()),
    ("unlicense", "unlicense", "", ()),
    ("wtfpl", "wtfpl", "", ("2",)),
    ("cc0", "cc0", "", ("1 0",)),
]
# Creative Commons: short and long names of the terms, with every version.
CC_TERMS = [
    ("by-nc-nd", "by nc nd", "attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?"),
    ("by-nc-sa", "by nc sa", "attribution non ?commercial share ?alike"),
    ("by-nc", "by nc", "attribution non ?commercial"),
    ("by-nd", "by nd", "attribution no ?deriv(?:ative)?s?(?: works)?"),
    ("by-sa", "by sa", "attribution share ?alike"),
    ("by", "by", "attribution"),
]
CC_VERSIONS = ("1 0", "2 0", "2 5", "3 0", "4 0")
# Short names that only count with a version, since alone they mean other things too.
SHORT_NAMES = [
    ("apache", ("1 1", "2 0")), ("mpl", ("1 0", "1 1", "2 0")), ("epl", ("1 0", "2 0")),
    ("eupl", ("1 0", "1 1", "1 2")), ("cddl", ("1 0", "1 1")), ("ofl", ("1 0", "1 1")),
    ("odbl", ("1 0",)),
]
# Names written in one word with their version, as in GPLv3 or LGPL2.1.
JOINED_NAMES = [
    ("agpl", ("", "v"), ("1", "3")), ("lgpl", ("", "v"), ("2", "2 1", "3")), ("gpl", ("", "v"), ("1", "2", "3")),
    ("fdl", ("v",), ("1 1", "1 2", "1 3")), ("apache", ("v",), ("2",)), ("mpl", ("v",), ("1 1", "2")),
    ("epl", ("v",), ("1", "2")), ("eupl", ("v",), ("1 1", "1 2")),
]
# Identifiers of SPDX tags that no other signature finds in the tag.
SPDX = """
    0BSD AFL-2.1 AFL-3.0 APSL-2.0 Artistic-1.0 Artistic-2.0 Beerware BlueOak-1.0.0 BSD-4-Clause BSL-1.0
    BUSL-1.1 CAL-1.0 CECILL-2.1 CECILL-B CECILL-C CPAL-1.0 CPL-1.0 curl ECL-2.0 EFL-2.0 Elastic-2.0
    Fair FTL HPND ICU IJG Intel IPL-1.0 ISC JSON Libpng libpng-2.0 LPL-1.02 LPPL-1.3c MIT MIT-0
    MulanPSL-2.0 NASA-1.3 NCSA NTP ODC-By-1.0 OLDAP-2.8 OpenSSL OSL-2.1 OSL-3.0 PDDL-1.0 PHP-3.0 PHP-3.01
    PostgreSQL Python-2.0 QPL-1.0 RPL-1.5 Ruby SISSL Sleepycat SSPL-1.0 TCL Unicode-3.0 UPL-1.0 Vim
    W3C X11 Zlib ZPL-2.0 ZPL-2.1""".split()
# Sentences that grant the rights in licenses whose texts often stand without a name.
GRANTS = [
    ("bsl", "permission", "is hereby granted free of charge to any person or organization"),
    ("mit", "permission", "is hereby granted free of charge"),
    ("isc", "permission", "to use copy modify and (?:or )?distribute this software for any purpose"),
    ("bsd", "redistribution", "and use in source and binary forms"),
    ("zlib", "altered", "source versions must be plainly marked as such"),
    ("unlicense", "unencumbered", "software released into the public domain"),
    *[(name, "licensed", f"under (?:the )?{name}(?! (?:licen|style|[0-9]))")
      for name in ("mit", "bsd", "isc", "zlib")],
]
# Notices that name no license but say something about the rights.
NOTICES = [
    ("public-domain", "public", "domain"),
    ("all-rights-reserved", "all", "rights reserved"),
    ("proprietary", "proprietary", "and confidential"),
]
LONGEST_WORDS = 16


class Signature(NamedTuple):
    label: str
    keyword: str
    pattern: str


def signatures() -> list[Signature]:
    """All signatures in order: a version that is named goes before the license alone."""
    found = []
    for label, keyword, rest, versions in LICENSES:
        words = f"{keyword} {rest}".strip()
        for version in sorted(versions, key=len, reverse=True):
            short = version.removesuffix(" 0").replace(" ", ".")
            found.append(Signature(f"{label}-{short}", keyword, f"{words} (?:version |v ?)?{version}"))
        found.append(Signature(label, keyword, words))
    for label, short, long in CC_TERMS:
        for keyword, words in (("cc", f"cc {short}"), ("creative", f"creative commons {long}")):
            for version in CC_VERSIONS:
                name = f"cc-{label}-{version.removesuffix(' 0').replace(' ', '.')}"
                found.append(Signature(name, keyword, f"{words} (?:international |unported |generic )?"
                                                      f"(?:licen[sc]e )?(?:version |v)?{version}"))
            found.append(Signature(f"cc-{label}", keyword, words))
    for label, versions in SHORT_NAMES:
        found += [Signature(f"{label}-{version.removesuffix(' 0').replace(' ', '.')}", label,
                            f"{label} (?:version |v ?)?{version}(?! [0-9])") for version in versions]
    for label, marks, versions in JOINED_NAMES:
        for version in versions:
            major, *minor = version.split()
            for keyword in (f"{label}{mark}{major}" for mark in marks):
                found.append(Signature(f"{label}-{version.replace(' ', '.')}", keyword,
                                       " ".join([keyword, *minor]) + ("" if minor else "(?: 0)?")))
    for name in SPDX:
        words = name.lower().replace("-", " ").replace(".", " ")
        found.append(Signature(name.lower().removesuffix(".0"), "spdx", f"spdx license identifier {words}"))
    return found + [Signature(label, keyword, f"{keyword} {rest}") for label, keyword, rest in GRANTS + NOTICES]


def _count(text: Column, part: str) -> Column:
    """Places of a short string in ``text``, which do not overlap."""
    return ((F.length(text) - F.length(F.replace(text, F.lit(part), F.lit("")))) / len(part)).cast("long")


def find_licenses(documents: DataFrame) -> DataFrame:
    """Add to each row: n_words, n_base, first_word, last_word, base_labels, labels, score, notices.

    ``n_base`` counts the exact phrases, ``first_word`` and ``last_word`` are the first and last
    word where one starts (null without any). ``notices`` lists what the signatures found, as
    (first, last, rank, label) in words. ``labels`` joins both kinds, ``score`` grows with the
    number of notices, from 0 without any towards 1. A null or empty text has no words. Only
    A-Z are folded to lower case. Columns of these names in the input are replaced.
    """
    # One blank around every word, capital letters as they are.
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(
        F.coalesce("text", F.lit("")), NO_WORD, " ")), F.lit(" "))
    rules = signatures()
    keywords = sorted({r.keyword for r in rules})
    gate = rf"(?i) (?:{'|'.join(keywords)}|under the mit license) "
    own = [c for c in documents.columns if c not in RESULT]
    rows = documents.select(*own, words.alias("_words"))
    rows = rows.select(*own, "_words", F.when(F.col("_words") == "  ", F.lit(0)).otherwise(
        _count(F.col("_words"), " ") - 1).cast("long").alias("n_words"))
    rows = rows.withColumn("_list", F.when(F.col("_words").rlike(gate), F.split(
        F.translate(F.trim("_words"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
        " ")).otherwise(F.array().cast("array<string>")))

    def places(list_: Column) -> Column:
        """Where keywords stand, with the words that follow."""
        keys = F.array(*[F.lit(k) for k in sorted({*keywords, "under"})])
        at = F.filter(F.transform(list_, lambda w, i: F.when(F.array_contains(keys, w), i)),
                      lambda i: i.isNotNull())
        return F.transform(at, lambda i: F.struct(
            i.cast("long").alias("at"), F.element_at(list_, i + 1).alias("keyword"),
            F.concat(F.array_join(F.slice(list_, i + 1, LONGEST_WORDS), " "), F.lit(" ")).alias("rest")))

    rows = rows.withColumn("_places", places(F.col("_list")))

    base = F.filter(F.transform("_places", lambda p: F.struct(p["at"].alias("at"), reduce(
        lambda other, x: F.when(p["rest"].startswith(x[0] + " "), F.lit(x[1])).otherwise(other),
        PHRASES.items(), F.lit(None).cast("string")).alias("label"))),
        lambda p: p["label"].isNotNull())

    by_keyword = F.create_map(*[x for k in keywords for x in (F.lit(k), F.array(*[
        F.struct(F.lit(rank).alias("rank"), F.lit(r.label).alias("label"),
                 F.lit(f"^{r.pattern} ").alias("pattern"))
        for rank, r in enumerate(rules) if r.keyword == k]))])

    def matches(p: Column) -> Column:
        tried = F.transform(F.coalesce(by_keyword[p["keyword"]], F.array().cast(
            "array<struct<rank:int,label:string,pattern:string>>")), lambda r: F.struct(
            p["at"].alias("first"),
            (-(p["at"] + _count(F.coalesce(F.regexp_substr(
                p["rest"], r["pattern"]), F.lit("")), " ") - 1)).alias("end"),
            r["rank"].alias("rank"), r["label"].alias("label")))
        return F.filter(tried, lambda m: -m["end"] >= m["first"])

    # In order of first word, longest first, then rank, a place inside another comes after it.
    found = F.array_sort(F.flatten(F.transform("_places", matches)))
    kind = "array<struct<first:long,last:long,rank:int,label:string>>"
    kept = F.aggregate(found, F.array().cast(kind), lambda done, m: F.when(
        (F.size(done) > 0) & (F.element_at(done, F.greatest(F.lit(-1), -F.size(done)))["last"] >= -m["end"]),
        done).otherwise(F.concat(done, F.array(F.struct(
            m["first"].alias("first"), (-m["end"]).alias("last"), m["rank"].alias("rank"),
            m["label"].alias("label"))))))
    rows = rows.withColumns({"_base": base, "notices": kept})
    starts, base_names = F.col("_base.at"), F.array_distinct(F.col("_base.label"))
    return rows.select(
        *own, "n_words", F.size("_base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(base_names), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base_names, F.col("notices.label"))), ",").alias("labels"),
        (1 - F.pow(F.lit(0.5), F.size("notices") + F.size("_base"))).alias("score"), "notices")


RESULT = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "notices")


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """License notices of all documents."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return find_licenses(documents).select("doc_id", *RESULT[:-1])
