"""Find licence statements by ordered signature rules.

Texts that hold one of a few keywords are reduced to lower-case words.  Each
rule there is a regular expression gated by a keyword of its own, so a text
meets only the rules that could match it.  Rules come in levels: tags and
grants say more than a name in passing, and full names say more than hints.
Where detections overlap, one that lies inside another of the same or a
stronger level is suppressed, so "GNU Lesser General Public License" is not
also reported as the General Public License.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlecast.llm.common import materialised, small_table

# Licence names as they read in lower-case words without punctuation:
# label | keyword that such a text must hold | regular expression of the name.
NAMES = r"""
mit | mit | (?:the )?mit licen[cs]e
mit | expat | (?:the )?expat licen[cs]e
mit-0 | mit | mit no attribution(?: licen[cs]e)?
x11 | x11 | (?:the )?x11 licen[cs]e
apache-1.1 | apache | apache (?:software )?licen[cs]e (?:version |v ?)?1 1
apache-2.0 | apache | apache (?:software )?licen[cs]e(?: (?:version |v ?)?2(?: 0)?)
apache | apache | apache (?:software )?licen[cs]e
bsd-2-clause | bsd | (?:2|two|simplified|free)(?: clause)? bsd licen[cs]e
bsd-3-clause | bsd | (?:3|three|new|modified|revised)(?: clause)? bsd licen[cs]e
bsd-4-clause | bsd | (?:4|four|original|old)(?: clause)? bsd licen[cs]e
bsd-0-clause | bsd | (?:0|zero) clause bsd(?: licen[cs]e)?
bsd | bsd | bsd(?: style)? licen[cs]e
isc | isc | isc licen[cs]e
zlib | zlib | zlib(?: libpng)? licen[cs]e
libpng | libpng | libpng licen[cs]e
agpl-3.0 | affero | (?:gnu )?affero general public licen[cs]e(?: (?:version |v ?)?3(?: 0)?)?
gpl-1.0 | general public | (?:gnu )?general public licen[cs]e (?:version |v ?)1(?: 0)?
gpl-2.0 | general public | (?:gnu )?general public licen[cs]e (?:version |v ?)2(?: 0)?
gpl-3.0 | general public | (?:gnu )?general public licen[cs]e (?:version |v ?)3(?: 0)?
gpl | general public | (?:gnu )?general public licen[cs]e
gpl-2.0 | gpl | gpl ?v ?2(?: 0)?
gpl-3.0 | gpl | gpl ?v ?3(?: 0)?
lgpl-2.0 | lesser | (?:gnu )?lesser general public licen[cs]e (?:version |v ?)2(?: 0)?
lgpl-2.0 | library general | (?:gnu )?library general public licen[cs]e (?:version |v ?)2(?: 0)?
lgpl-2.1 | lesser | (?:gnu )?lesser general public licen[cs]e (?:version |v ?)2 1
lgpl-3.0 | lesser | (?:gnu )?lesser general public licen[cs]e (?:version |v ?)3(?: 0)?
lgpl | lesser | (?:gnu )?lesser general public licen[cs]e
lgpl | library general | (?:gnu )?library general public licen[cs]e
lgpl | lgpl | lgpl(?: ?v ?[23](?: [01])?)?
gfdl-1.2 | documentation | (?:gnu )?free documentation licen[cs]e (?:version |v ?)1 2
gfdl-1.3 | documentation | (?:gnu )?free documentation licen[cs]e (?:version |v ?)1 3
gfdl | documentation | (?:gnu )?free documentation licen[cs]e
gpl-classpath | classpath | classpath exception
mpl-1.0 | mozilla | mozilla public licen[cs]e (?:version |v ?)?1 0
mpl-1.1 | mozilla | mozilla public licen[cs]e (?:version |v ?)?1 1
mpl-2.0 | mozilla | mozilla public licen[cs]e (?:version |v ?)?2(?: 0)?
mpl | mozilla | mozilla public licen[cs]e
epl-1.0 | eclipse | eclipse public licen[cs]e (?:version |v ?)?1(?: 0)?
epl-2.0 | eclipse | eclipse public licen[cs]e (?:version |v ?)?2(?: 0)?
epl | eclipse | eclipse public licen[cs]e
edl-1.0 | eclipse | eclipse distribution licen[cs]e
cddl-1.0 | common development | common development and distribution licen[cs]e
cpl-1.0 | common public | common public licen[cs]e
cpal-1.0 | attribution licen | common public attribution licen[cs]e
ibm-public | ibm | ibm public licen[cs]e
eupl-1.1 | european union | european union public licen[cs]e (?:version |v ?)?1 1
eupl-1.2 | european union | european union public licen[cs]e (?:version |v ?)?1 2
eupl | european union | european union public licen[cs]e
artistic-1.0 | artistic | artistic licen[cs]e (?:version |v ?)?1(?: 0)?
artistic-2.0 | artistic | artistic licen[cs]e (?:version |v ?)?2(?: 0)?
artistic | artistic | artistic licen[cs]e
perl | perl | same terms as perl(?: itself)?
python-2.0 | python | python (?:software foundation )?licen[cs]e
ruby | ruby | ruby licen[cs]e
php-3.01 | php | php licen[cs]e
boost-1.0 | boost | boost software licen[cs]e
unlicense | unlicense | (?:the )?unlicense
wtfpl | wtfpl | wtfpl
beerware | beerware | beerware licen[cs]e
postgresql | postgresql | postgresql licen[cs]e
openssl | openssl | openssl licen[cs]e
sleepycat | sleepycat | sleepycat licen[cs]e
ncsa | ncsa | (?:university of illinois )?ncsa open source licen[cs]e
afl-3.0 | academic free | academic free licen[cs]e
osl-3.0 | open software | open software licen[cs]e
ms-pl | microsoft | microsoft public licen[cs]e
ms-rl | microsoft | microsoft reciprocal licen[cs]e
apsl-2.0 | apple | apple public source licen[cs]e
ofl-1.1 | open font | (?:sil )?open font licen[cs]e
odbl-1.0 | open database | open database licen[cs]e
odc-by-1.0 | open data commons | open data commons attribution licen[cs]e
pddl-1.0 | public domain | public domain dedication and licen[cs]e
cecill | cecill | cecill(?: [abc])?(?: licen[cs]e)?
mulan-2.0 | mulan | mulan permissive software licen[cs]e
upl-1.0 | universal permissive | universal permissive licen[cs]e
bsl-1.1 | business source | business source licen[cs]e
sspl-1.0 | server side | server side public licen[cs]e
elastic-2.0 | elastic | elastic licen[cs]e
json | json | json licen[cs]e
w3c | w3c | w3c software (?:notice and )?licen[cs]e
unicode | unicode | unicode(?: data files and software)? licen[cs]e
latex-1.3 | latex | latex project public licen[cs]e
qpl-1.0 | q public | q public licen[cs]e
zpl-2.1 | zope | zope public licen[cs]e
vim | vim | vim licen[cs]e
curl | curl | curl licen[cs]e
cc0-1.0 | cc0 | cc0(?: 1 0)?(?: universal)?
cc-by-4.0 | cc by | cc by 4 0
cc-by-3.0 | cc by | cc by 3 0
cc-by-2.0 | cc by | cc by 2 [05]
cc-by-sa-4.0 | cc by sa | cc by sa 4 0
cc-by-sa-3.0 | cc by sa | cc by sa 3 0
cc-by-sa-2.0 | cc by sa | cc by sa 2 [05]
cc-by-nc-4.0 | cc by nc | cc by nc 4 0
cc-by-nc-3.0 | cc by nc | cc by nc 3 0
cc-by-nc-sa-4.0 | cc by nc sa | cc by nc sa 4 0
cc-by-nc-sa-3.0 | cc by nc sa | cc by nc sa 3 0
cc-by-nc-nd-4.0 | cc by nc nd | cc by nc nd 4 0
cc-by-nc-nd-3.0 | cc by nc nd | cc by nc nd 3 0
cc-by-nd-4.0 | cc by nd | cc by nd 4 0
cc-by-nd-3.0 | cc by nd | cc by nd 3 0
cc-by-sa-4.0 | creative commons | creative commons attribution share ?alike(?: 4 0)?(?: international)?
cc-by-nc-4.0 | creative commons | creative commons attribution non ?commercial(?: 4 0)?(?: international)?
cc-by-nc-sa-4.0 | creative commons | creative commons attribution non ?commercial share ?alike(?: 4 0)?(?: international)?
cc-by-nc-nd-4.0 | creative commons | creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: 4 0)?(?: international)?
cc-by-nd-4.0 | creative commons | creative commons attribution no ?deriv(?:ative)?s?(?: 4 0)?(?: international)?
cc-by-4.0 | creative commons | creative commons attribution(?: 4 0)?(?: international)?(?: licen[cs]e)?
cc0-1.0 | creative commons | creative commons zero(?: 1 0)?(?: universal)?
creative-commons | creative commons | creative commons(?: public)? licen[cs]e
"""

# Statements that tell a licence, or the lack of one, without its name; the same columns.
STATEMENTS = r"""
mit | free of charge | permission is hereby granted free of charge to any person obtaining a copy
isc | without fee | permission to use copy modify and or distribute this software for any purpose with or without fee
bsd | redistribution | redistribution and use in source and binary forms with or without modification
bsd-3-clause | endorse or promote | may be used to endorse or promote products derived from this software
gpl | free software foundation | under the terms of the gnu general public licen[cs]e as published by the free software foundation
lgpl | free software foundation | under the terms of the gnu lesser general public licen[cs]e as published by the free software foundation
zlib | express or implied | provided as is without any express or implied warranty in no event will the authors
public-domain | public domain | (?:released|placed|dedicated|is|are) (?:in|into|to) the public domain
proprietary | all rights reserved | all rights reserved
proprietary | proprietary | proprietary and confidential
permission | permission | (?:reprinted|reproduced|used) (?:with|by)(?: the)?(?: kind)? permission
"""

# How a name is used, by level: template of the expression around the name, confidence.
LEVELS = {
    1: (r"spdx licen[cs]e identifier {}", 1.0),
    2: (r"(?:(?:re)?licen[cs]ed|released|distributed|available|published|provided|covered) (?:under|by) "
        r"(?:(?:the|a|an) )?(?:terms (?:and conditions )?of )?(?:(?:the|a|an) )?{}", 0.95),
    3: (r"{}", 0.7),
}
STATEMENT_LEVEL, STATEMENT_CONFIDENCE = 2, 0.8

# A text without any of these meets no rule.
GATES = ("licen", "spdx", "public domain", "rights reserved", "permission", "creative commons", " cc by ", " cc0 ",
         "gpl", "terms as perl", " wtfpl ", " cecill ", "classpath exception", "and confidential",
         "with or without modification", "endorse or promote", "express or implied", "mit no attribution", "clause bsd")

BASE = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def signature_rules() -> list[dict]:
    """All rules in order: every name in every use, then the statements."""
    rules = []
    for level, (template, confidence) in LEVELS.items():
        for label, keyword, name in _lines(NAMES):
            rules.append({"label": label, "keyword": keyword, "pattern": template.format(name), "level": level,
                          "confidence": confidence})
    for label, keyword, pattern in _lines(STATEMENTS):
        rules.append({"label": label, "keyword": keyword, "pattern": pattern, "level": STATEMENT_LEVEL,
                      "confidence": STATEMENT_CONFIDENCE})
    return [rule | {"rule": i, "pattern": f"(?<= ){rule['pattern']}(?= )"} for i, rule in enumerate(rules)]


def license_detections(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every detection that no other one suppresses: ``doc_id, label, level,
    confidence, first_word, end_word``, words counted from 0.

    A text is matched as a whole.  Null and empty texts have none, and neither
    has a row whose id is null.  A repeated row repeats its detections."""
    texts = _worded_texts(docs, id_col, text_col).where(_gated("words") & F.col("id").isNotNull())
    found = _detections(texts.select(F.struct(F.monotonically_increasing_id(), "id").alias("id"), "words"))
    return found.withColumn("id", F.col("id.id")).withColumnRenamed("id", id_col)


def _detections(texts: DataFrame) -> DataFrame:
    rules = F.broadcast(small_table(texts.sparkSession, signature_rules(),
                                    "rule int, label string, keyword string, pattern string, level int, confidence double"))
    keywords = F.array(*[F.lit(k) for k in sorted({rule["keyword"] for rule in signature_rules()})])
    texts = texts.select("id", "words", F.explode(F.filter(keywords, lambda k: F.contains("words", k))).alias("keyword"))
    tried = texts.join(rules, "keyword").select(
        "id", "rule", "label", "level", "confidence",
        F.transform(F.expr("split(words, pattern, -1)"), _gaps).alias("before"),
        F.transform(F.expr("regexp_extract_all(words, pattern, 0)"), _gaps).alias("inside"))
    hits = tried.where(F.size("inside") > 0).select(
        "id", "rule", "label", "level", "confidence", F.posexplode(F.arrays_zip("before", "inside")).alias("n", "part"))
    hits = hits.where(F.col("part.inside").isNotNull())
    so_far = Window.partitionBy("id", "rule").orderBy("n")
    hits = hits.withColumn("end", F.sum(F.col("part.before") + F.col("part.inside")).over(so_far))
    hits = hits.select("id", "rule", "label", "level", "confidence", (F.col("end") - F.col("part.inside") - 1).alias("first_word"),
                       F.col("end").alias("end_word"))
    # Ordered by start, a detection lies in an earlier one if that reaches at least as far.
    earlier = (Window.partitionBy("id").orderBy("first_word", F.desc("end_word"), "level", "rule")
               .rowsBetween(Window.unboundedPreceding, -1))
    reach = [F.max(F.when(F.col("level") <= level, F.col("end_word"))).over(earlier) for level in LEVELS]
    covered = F.element_at(F.array(*reach), F.col("level"))
    hits = hits.withColumn("covered", F.coalesce(covered, F.lit(-1))).where("covered < end_word")
    return hits.select("id", "label", "level", "confidence", "first_word", "end_word")


def license_scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its number of words, the places of the base
    phrases with their labels, all labels found and the best confidence.

    Null counts as empty: no words, no labels, score 0.  Every row is read by
    itself, so rows that repeat an id, or have none, get the labels of their own text."""
    texts = _worded_texts(docs, id_col, text_col)
    texts = materialised(texts.select("id", F.monotonically_increasing_id().alias("row"), F.greatest(_gaps(F.col("words")) - 1, F.lit(0)).cast("long").alias("n_words"),
                                      F.when(_gated("words"), F.col("words")).alias("words")))
    found = _detections(texts.where("words IS NOT NULL").select(F.col("row").alias("id"), "words")).groupBy("id").agg(
        F.collect_set("label").alias("found"), F.max("confidence").alias("best"), F.count("*").alias("n_detections")).withColumnRenamed("id", "row")
    rows = texts.select("id", "row", "n_words", F.split(F.trim("words"), " ").alias("words"))
    rows = rows.select("id", "row", "n_words", *[_places(phrase).alias(label) for phrase, label in BASE.items()])
    places = F.concat(*[F.coalesce(F.col(label), F.array().cast("array<int>")) for label in BASE.values()])
    base = F.filter(F.array(*[F.when(F.size(label) > 0, F.lit(label)) for label in BASE.values()]), F.isnotnull)
    rows = rows.select("id", "row", "n_words", places.alias("places"), base.alias("base")).join(found, "row", "left")
    labels = F.array_sort(F.array_union("base", F.coalesce("found", F.array().cast("array<string>"))))
    return rows.select(
        F.col("id").alias(id_col), "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"), F.array_max("places").cast("long").alias("last_word"),
        F.array_join(F.array_sort("base"), ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"),
        F.greatest(F.coalesce("best", F.lit(0.0)), F.when(F.size("places") > 0, 0.7).otherwise(0.0)).alias("score"),
        F.coalesce("n_detections", F.lit(0)).alias("n_detections"))


def _lines(table: str) -> list[list[str]]:
    return [[part.strip() for part in line.split(" | ")] for line in table.strip().splitlines()]


def _gated(words: str) -> Column:
    gate = F.contains(words, F.lit(GATES[0]))
    for word in GATES[1:]:
        gate = gate | F.contains(words, F.lit(word))
    return gate


def _worded_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, words``: a text's lower-case words, each between single spaces; one space if there is none.

    The words come out of a generator, so that the many expressions that read
    them do not each reduce the text again."""
    words = F.trim(F.regexp_replace(F.lower(F.coalesce(F.col(text_col), F.lit(""))), BETWEEN_WORDS, " "))
    spaced = F.regexp_replace(F.concat(F.lit(" "), words, F.lit(" ")), "^ +$", " ")
    return docs.select(F.col(id_col).alias("id"), F.explode(F.array(spaced)).alias("words"))


def _gaps(part: Column) -> Column:
    return F.length(part) - F.length(F.replace(part, F.lit(" ")))


def _places(phrase: str) -> Column:
    """Where the words of the phrase stand one after the other."""
    first, *rest = phrase.split(" ")
    match = f"w = '{first}'" + "".join(f" AND get(words, i + {k}) = '{word}'" for k, word in enumerate(rest, 1))
    return F.expr(f"filter(transform(words, (w, i) -> CASE WHEN {match} THEN i END), i -> i IS NOT NULL)")
