"""Replace personal data by invented values of the same type and format.

E-mail addresses, phone numbers, card numbers, social security numbers, IP addresses, long
hexadecimal secrets and titled names are found by one pattern. Each distinct value gets a surrogate
that depends on a secret key and the value only, so all mentions of a value change alike in every
text. Titles stay, and the words of a name are replaced one by one wherever the text has them, with a
title or without: a family shares its surrogate, and a first name gets one of the same gender. Surrogates that meet another's, or a value that occurs in the texts, are drawn again until all
differ. Everything runs on Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linework.operators.components import stored

_MALE = "Mr|Herr|Monsieur|Señor|Господин"
_FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Госпожа"
_TITLE = f"(?:{_FEMALE}|{_MALE})"
#: Kinds of personal data and their patterns; the first that fits decides.
KINDS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "ip": r"(?<![\p{L}\p{N}.])\d{1,3}(?:\.\d{1,3}){3}(?![\p{L}\p{N}]|\.\d)",
    "ssn": r"(?<![\p{L}\p{N}-])\d{3}-\d{2}-\d{4}(?![\p{L}\p{N}-])",
    "card": r"(?<![\p{L}\p{N}])(?:\d{4}[ -]?){3}\d{1,7}(?![\p{L}\p{N}])",
    "phone": r"(?<![\p{L}\p{N}])(?:\+\d{1,3}[ .-]?)?\(?\d{2,4}\)?[ .-]\d{3,4}[ .-]\d{3,4}(?!\p{N})|\+\d{8,15}(?!\p{N})",
    "secret": r"(?<![\p{L}\p{N}])(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?![\p{L}\p{N}])",
    "name": rf"(?<!\p{{L}}){_TITLE}\.? \p{{Lu}}\p{{L}}+(?: \p{{Lu}}\p{{L}}+)?",
}
PATTERN = "|".join(KINDS.values())
_UNNAMED = "|".join(pattern for kind, pattern in KINDS.items() if kind != "name")
_NAMES = ("name", "male", "female")


def _kind(value: Column) -> Column:
    """The kind of a matched value."""
    kind = F.lit("name")
    for name, pattern in reversed(list(KINDS.items())[:-1]):
        kind = F.when(value.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    return kind


def _canonical(kind: Column, value: Column) -> Column:
    """What mentions of one thing have in common: digits for numbers, else the text in lower case."""
    return F.when(kind.isin("phone", "card", "ssn"), F.regexp_replace(value, r"\D", "")).otherwise(F.lower(value))


def _syllables(digest: Column, n: int) -> Column:
    """``2 * n`` letters, consonants and vowels in turn, from a hexadecimal digest."""
    hexadecimal = "0123456789abcdef"
    return F.concat(*[part for i in range(n) for part in (
        F.translate(F.substring(digest, 2 * i + 1, 1), hexadecimal, "bdfghklmnprstvwz"),
        F.translate(F.substring(digest, 2 * i + 2, 1), hexadecimal, "aeiouaeiouaeioua"))])


def _draw(kind: Column, canonical: Column, attempt: Column, key: str) -> Column:
    """A surrogate in canonical form."""
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, canonical, attempt.cast("string")), 256)
    digits = F.translate(F.repeat(digest, 2), "abcdef", "281946")
    size = F.length(canonical)
    body = F.concat(F.lit("9"), F.substr(digits, F.lit(1), size - 2))
    fitting = F.filter(F.sequence(F.lit(0), F.lit(9)), lambda d: F.call_function("luhn_check", F.concat(body, d.cast("string"))))
    check = F.when(F.call_function("luhn_check", canonical), F.get(fitting, F.lit(0))).otherwise((F.get(fitting, F.lit(0)) + 1) % 10)
    octets = [F.conv(F.substring(digest, i, 2), 16, 10) for i in (3, 5, 7)]
    # A name that was taken is drawn again with one more syllable, so names can't run out.
    first = F.substring(_syllables(digest, 16), F.lit(1), (2 * (attempt + 2)).cast("int"))
    names = (F.when(kind == "female", F.concat(first, F.lit("ina"))).when(kind == "male", F.concat(first, F.lit("on")))
             .otherwise(F.concat(F.substring(_syllables(digest, 16), F.lit(1), (2 * (attempt + 3)).cast("int")), F.lit("r"))))
    return (F.when(kind == "email", F.concat(_syllables(digest, 4), F.lit("."), F.substring(digits, 20, 4), F.lit("@example.org")))
            .when(kind == "ip", F.concat_ws(".", F.lit(240) + F.conv(F.substring(digest, 1, 1), 16, 10).cast("int"), *octets))
            .when(kind == "card", F.concat(body, check.cast("string")))
            .when(kind.isin("phone", "ssn"), F.substr(digits, F.lit(1), size))
            .when(kind == "secret", F.substr(F.repeat(digest, F.ceil(size / 64).cast("int")), F.lit(1), size))
            .otherwise(names))


def _render(kind: Column, value: Column, drawn: Column) -> Column:
    """A surrogate in the format of the value that it replaces.

    Numbers keep their separators and a phone number its country code; secrets keep their case; names
    keep the script.
    """
    code = F.when(kind == "phone", F.regexp_extract(value, r"^\+\d{1,3}(?=\D)", 0)).otherwise("")
    rest = F.substr(value, F.length(code) + 1)
    fresh = F.substr(drawn, F.greatest(F.length(code), F.lit(1)))
    filled = F.array_join(F.zip_with(F.split(rest, r"\d", -1), F.split(fresh, ""),
                                     lambda gap, digit: F.concat(F.coalesce(gap, F.lit("")), F.coalesce(
                                         F.when(gap.isNotNull(), digit), F.lit("")))), "")
    # One gap more than digits: the last drawn digit would follow the last gap.
    numbers = F.concat(code, F.substr(filled, F.lit(1), F.length(rest)))
    name = F.initcap(drawn)
    cyrillic = F.translate(name, "abdefghiklmnoprstuvwzBDFGHKLMNPRSTVWZ", "абдефгхиклмнопрстувшзБДФГХКЛМНПРСТВШЗ")
    return (F.when(kind.isin("phone", "card", "ssn"), numbers)
            .when(kind == "secret", F.when(value.rlike("[A-F]"), F.upper(drawn)).otherwise(drawn))
            .when(kind.isin(*_NAMES), F.when(value.rlike(r"\p{IsCyrillic}$"), cyrillic).otherwise(name))
            .otherwise(drawn))


def draw_surrogates(values: DataFrame, key: str) -> DataFrame:
    """``value, kind, surrogate`` for the distinct rows of ``values (value, kind)``.

    Different things get different surrogates, and none equals a value that occurs: of those that
    meet, one keeps its surrogate and the others draw again.
    """
    kinds = values.select("value", "kind", _canonical(F.col("kind"), F.col("value")).alias("canonical"))
    kinds = stored(kinds, "personal-values")
    things = kinds.select("kind", "canonical").distinct().withColumn("attempt", F.lit(0))
    taken = kinds.select("kind", F.col("canonical").alias("drawn"), F.lit(True).alias("occurs")).distinct()
    same = Window.partitionBy("kind", "drawn").orderBy(F.desc("settled"), "canonical")
    things = things.withColumn("settled", F.lit(False))
    while True:
        drawn = things.withColumn("drawn", _draw(F.col("kind"), F.col("canonical"), F.col("attempt"), key))
        judged = stored(drawn.join(taken, ["kind", "drawn"], "left").withColumn("rank", F.row_number().over(same))
                        .select("kind", "canonical", "attempt", "drawn", (F.col("occurs").isNull() & (F.col("rank") == 1)).alias("settled")), "surrogates")
        if judged.where("NOT settled").isEmpty():
            break
        things = judged.select("kind", "canonical", (F.col("attempt") + F.when(F.col("settled"), 0).otherwise(1)).alias("attempt"), "settled")
    return kinds.join(judged, ["kind", "canonical"]).select(
        "value", "kind", _render(F.col("kind"), F.col("value"), F.col("drawn")).alias("surrogate"))


def _name_words(text: Column) -> Column:
    """``value, kind`` of the words in titled names: ``name`` for a family, or the gender for a first name."""
    def words(person: Column) -> Column:
        parts = F.split(person, " ")
        gender = F.when(parts[0].rlike(rf"^(?:{_FEMALE})\.?$"), "female").otherwise("male")
        family = F.struct(F.element_at(parts, -1).alias("value"), F.lit("name").alias("kind"))
        return F.when(F.size(parts) == 3, F.array(F.struct(parts[1].alias("value"), gender.alias("kind")), family)).otherwise(F.array(family))

    return F.array_distinct(F.flatten(F.transform(F.regexp_extract_all(text, F.lit(KINDS["name"]), F.lit(0)), words)))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and the number of replaced values in ``n_replaced``.

    Texts without personal data, and NULL, stay as they are. Each row is kept, repeated ones too. A first
    name that never follows a title in its text stays. A word that is both a first name and a family in
    one text counts as a family.
    """
    names = [c for c in docs.columns if c not in ("text", "n_replaced")]
    has_any = F.coalesce(F.col("text").rlike(PATTERN), F.lit(False))
    clean = docs.where(~has_any).select(*[F.col(f"`{c}`") for c in names], "text", F.lit(0).alias("n_replaced"))
    # The given columns stay in a struct, so that their names can't clash with others.
    marked = docs.where(has_any).select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), "text",
                                        F.sha2(F.encode("text", "UTF-8"), 256).alias("key"), _name_words(F.col("text")).alias("people"))
    pattern = F.when(F.size("people") == 0, F.lit(_UNNAMED)).otherwise(F.concat(
        F.lit(_UNNAMED + r"|(?<!\p{L})(?:"), F.array_join(F.array_distinct("people.value"), "|"), F.lit(r")(?!\p{L})")))
    found = stored(marked.select("key", "people", F.regexp_extract_all("text", pattern, F.lit(0)).alias("values"))
                   .dropDuplicates(["key"]), "personal-data")
    people = found.select("key", F.explode("people").alias("p")).groupBy("key", F.col("p.value").alias("value")).agg(
        F.max(F.col("p.kind")).alias("named"))
    mentions = stored(found.select("key", F.posexplode("values").alias("i", "value")).join(people, ["key", "value"], "left")
                      .select("key", "i", "value", F.coalesce("named", _kind(F.col("value"))).alias("kind")), "personal-mentions")
    surrogates = draw_surrogates(mentions.select("value", "kind").distinct(), key)
    filled = (mentions.join(surrogates, ["value", "kind"]).groupBy("key")
              .agg(F.sort_array(F.collect_list(F.struct("i", "surrogate"))).alias("found"))
              .select("key", F.col("found.surrogate").alias("new")))
    text = F.array_join(F.zip_with(F.split("text", pattern, -1), "new", lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), "")
    replaced = marked.join(filled, "key").select(*[F.col("row").getField(c).alias(c) for c in names], text.alias("text"),
                                                 F.size("new").alias("n_replaced"))
    order = [F.col(f"`{c}`") for c in docs.columns if c != "n_replaced"]
    return clean.unionByName(replaced).select(*order, "n_replaced")


def surrogate_table(spark: SparkSession, tables: str, key: str = "change this key") -> DataFrame:
    """All ``documents`` with surrogates for personal data. Keep the key secret and use your own."""
    return replace_personal_data(spark.read.parquet(f"{tables}/documents.parquet"), key)
