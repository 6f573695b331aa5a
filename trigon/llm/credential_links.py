"""Finding secrets in texts, with the parts of multipart credentials linked to each other.

Three kinds of secret are reported wherever they stand: assignments to a name
such as ``password``, access key ids, and long runs of hex digits. Other parts
of a credential are too weak to report alone: a user name, a random-looking
word, or the address of a service may each be harmless. They are reported only
where complementary parts meet, that is where an identifier, a secret and
perhaps an endpoint lie within a few hundred characters of each other.

Parts are linked by an interval join. Each text is divided into scopes as wide
as the longest distance allowed, and a part is compared with those in its own
and in the next scope. A scope holds few parts whatever the length of the text.
Everything is made of DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trigon.llm.corpus import read_corpus_table
from trigon.session import stored

#: Kinds that are reported anywhere: pattern, the group whose length counts, and its least length.
STRONG = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{32,}", 0, 32),
}
#: Kinds that are reported only beside others: an identifier with a secret.
WEAK = {
    "identifier": (r"""(?i)\b(user(name)?|login|account|client_id|key_id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.@-]+)""", 3, 3),
    "secret": (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9a-z+/_-]*+[A-Z])[A-Za-z0-9+/_-]{20,}+={0,2}+(?![A-Za-z0-9+/_=-])", 0, 20),
    "endpoint": (r"(?i)\b(https?|jdbc:[a-z]+|postgres(ql)?|mysql|mongodb|redis|amqp|s3|ssh|ftp)://[^\s\"'<>]+", 0, 8),
}
#: The part that each kind plays in a credential.
ROLES = {"assign": "secret", "access": "identifier", "hex": "secret", "identifier": "identifier", "secret": "secret", "endpoint": "endpoint"}
KINDS = [*STRONG, *WEAK]
#: Characters between the starts of two parts of one credential, at most.
SCOPE = 300
#: Matches of a text whose places are found in one go.
RUN = 256


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _matches(text: Column, kind: str) -> Column:
    """All leftmost matches of a kind that are long enough, as ``(start, kind, end)`` in code points.

    Splitting at the pattern gives the text between the matches, so running
    lengths of both give the places. ``kind`` is the number of the kind.
    """
    pattern, group, least = (STRONG | WEAK)[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    sizes = F.transform(
        F.arrays_zip(F.split(text, pattern).alias("between"), found.alias("match"), counted.alias("part")),
        lambda x: F.struct(F.length(x["between"]).alias("gap"), F.length(x["match"]).alias("size"), F.length(x["part"]).alias("part")),
    )
    number = F.lit(KINDS.index(kind))

    def place(matches: Column, start: Column) -> Column:
        """Places of a few matches. Each step copies what it has so far, hence only a few."""
        none = F.array().cast("array<struct<start:int,kind:int,end:int,part:int>>")

        def add(done: Column, x: Column) -> Column:
            at = F.coalesce(F.get(done, F.size(done) - 1)["end"], start) + x["gap"]
            return F.concat(done, F.array(F.struct(at.alias("start"), number.alias("kind"), (at + x["size"]).alias("end"), x["part"].alias("part"))))

        return F.aggregate(matches, none, add)

    def place_all(matches: Column) -> Column:
        firsts = F.when(F.size(matches) > 0, F.sequence(F.lit(1), F.size(matches), F.lit(RUN))).otherwise(F.array().cast("array<int>"))
        return _once(F.transform(firsts, lambda i: F.slice(matches, i, RUN)), place_runs)

    def place_runs(runs: Column) -> Column:
        lengths = F.transform(runs, lambda r: F.aggregate(r, F.lit(0), lambda n, x: n + x["gap"] + x["size"]))
        starts = F.aggregate(lengths, F.array(F.lit(0)), lambda done, n: F.concat(done, F.array(F.get(done, F.size(done) - 1) + n)))
        return _once(starts, lambda at: F.flatten(F.transform(runs, lambda r, i: place(r, F.get(at, i)))))

    # The last piece of text has no match behind it, and so a null size.
    whole = F.filter(sizes, lambda x: x["size"].isNotNull())
    placed = _once(whole, place_all)
    kept = F.filter(placed, lambda m: m["part"] >= least)
    return F.transform(kept, lambda m: F.struct(m["start"], m["kind"], m["end"]))


def _joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, by start and then kind, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    text = F.transform(F.array_sort(spans), lambda m: F.concat_ws(":", F.get(names, m["kind"]), m["start"], m["end"]))
    return F.array_join(text, ",")


def _same_text(a: str, b: str) -> Column:
    return F.col(f"{a}.id").eqNullSafe(F.col(f"{b}.id")) & (F.col(f"{a}.hash") == F.col(f"{b}.hash"))


def _without_overlaps(parts: DataFrame) -> DataFrame:
    """Leave out the weak parts that overlap a strong one. Parts meet in the scopes that they cover."""
    scopes = F.sequence(F.floor(F.col("m.start") / SCOPE), F.floor((F.col("m.end") - 1) / SCOPE))
    covered = parts.select("id", "hash", "m", F.explode(scopes).alias("scope"))
    weak, strong = covered.where(F.col("m.kind") >= len(STRONG)).alias("a"), covered.where(F.col("m.kind") < len(STRONG)).alias("b")
    overlap = (F.col("b.m.start") < F.col("a.m.end")) & (F.col("a.m.start") < F.col("b.m.end"))
    hidden = weak.join(strong, _same_text("a", "b") & (F.col("a.scope") == F.col("b.scope")) & overlap).select("a.id", "a.hash", "a.m")
    return parts.alias("a").join(hidden.distinct().alias("b"), _same_text("a", "b") & (F.col("a.m") == F.col("b.m")), "left_anti")


def _linked(parts: DataFrame) -> DataFrame:
    """The weak parts that complementary ones stand beside: ``(id, hash, weak)``.

    ``parts`` has a row per part with its text's ``id`` and ``hash``. An
    identifier needs a secret in reach and a secret an identifier; an endpoint
    needs both.
    """
    role = F.element_at(F.create_map(*[F.lit(x) for i, k in enumerate(KINDS) for x in (i, ROLES[k])]), F.col("m.kind"))
    apart = _without_overlaps(parts.distinct())
    own = stored(apart.select("id", "hash", "m", role.alias("role"), F.floor(F.col("m.start") / SCOPE).alias("scope")), "credential_scopes")
    weak = own.where(F.col("m.kind") >= len(STRONG)).withColumn("near", F.explode(F.array(*[F.col("scope") + i for i in (-1, 0, 1)])))
    a, b = weak.alias("a"), own.alias("b")
    reach = F.abs(F.col("a.m.start") - F.col("b.m.start")) <= SCOPE
    met = a.join(
        b,
        _same_text("a", "b")
        & (F.col("a.near") == F.col("b.scope"))
        & (F.col("a.role") != F.col("b.role"))
        & reach,
    )
    beside = met.groupBy("a.id", "a.hash", "a.m", "a.role").agg(
        F.bool_or(F.col("b.role") == "secret").alias("secret"), F.bool_or(F.col("b.role") == "identifier").alias("identifier")
    )
    enough = (
        F.when(F.col("role") == "identifier", F.col("secret"))
        .when(F.col("role") == "secret", F.col("identifier"))
        .otherwise(F.col("secret") & F.col("identifier"))
    )
    return beside.where(enough).groupBy("id", "hash").agg(F.collect_set("m").alias("weak"))


def credential_spans(docs: DataFrame) -> DataFrame:
    """``(doc_id, strong, weak)`` for every row of ``docs``: arrays of ``(start, kind, end)``.

    ``strong`` holds the spans reported anywhere, ``weak`` those of linked
    parts. ``kind`` counts in the order of :data:`KINDS`. A part that overlaps
    a strong span is that span, not a weak one. A null text is read as empty.
    Rows that repeat both id and text are scanned alike. Columns other than
    ``doc_id`` and ``text`` are not read.
    """
    text = F.coalesce("text", F.lit(""))
    scanned = docs.select(
        F.col("doc_id").alias("id"),
        F.xxhash64("text").alias("hash"),
        F.concat(*[_matches(text, k) for k in STRONG]).alias("strong"),
        F.concat(*[_matches(text, k) for k in WEAK]).alias("all_weak"),
    )
    found = stored(scanned, "credential_parts")
    several = found.where((F.size("all_weak") > 0) & (F.size("strong") + F.size("all_weak") > 1)).withColumn("parts", F.concat("strong", "all_weak"))
    linked = _linked(several.select("id", "hash", F.explode("parts").alias("m"))).withColumnsRenamed({"id": "_id", "hash": "_hash"})
    joined = found.join(linked, F.col("id").eqNullSafe(F.col("_id")) & (F.col("hash") == F.col("_hash")), "left")
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    return joined.select(F.col("id").alias("doc_id"), "strong", F.coalesce("weak", none).alias("weak"))


def credential_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the number of secrets of each kind and the places of all."""
    spans = credential_spans(read_corpus_table(spark, tables_dir, "documents"))

    def number(kind: str) -> Column:
        return F.size(F.filter("strong", lambda m: m["kind"] == KINDS.index(kind))).cast("long")

    return spans.select(
        "doc_id",
        *[number(k).alias(f"n_{k}") for k in STRONG],
        F.sha2(_joined(F.col("strong")), 256).alias("base_sha256"),
        _joined(F.concat("strong", "weak")).alias("spans"),
        F.size("weak").cast("long").alias("n_linked"),
    )
