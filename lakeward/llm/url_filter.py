"""URL filters: host rules, and a character language-model ratio for all other URLs.

Rules judge the URLs they fit.  Those URLs teach two variable-order Markov
models of characters, one of accepted and one of rejected URLs.  Any other URL is
judged by the mean log-likelihood ratio of its characters against a threshold
calibrated on judged URLs that the models have not seen.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.llm.columns import let, lower_ascii, stored

ALLOW, BLOCK = "allow", "block"

# Host and path prefix with the verdict on URLs below them.
RULES = {"net/": BLOCK, "example.net/en/": ALLOW, "example.com/de/": BLOCK, "org/fr/": ALLOW}

# Characters before the one that is predicted, and the chance of one never seen.
ORDER = 4
UNSEEN = 1 / 256


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of ``url``; both empty if it is null or has no ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)
    return lower_ascii(F.coalesce(host, F.lit(""))), F.coalesce(path, F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits: its host or a subdomain of it, and a path that starts as the rule's."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, start = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _url_id(url: Column) -> Column:
    """Two hashes that stand for a URL, so that its characters need not carry it along."""
    return F.struct(F.xxhash64(url).alias("a"), F.xxhash64(url, F.lit(1)).alias("b"))


def _characters(urls: DataFrame, order: int) -> DataFrame:
    """``(id, verdict, gram)`` for each character of each URL: ``gram`` holds it and the ``order`` before it.

    The work grows with the length of a URL, not with its square.
    """
    line = F.split(F.concat(F.lit("\x02" * order), F.col("url"), F.lit("\x03")), "")
    grams = let(line, lambda signs: F.transform(
        F.sequence(F.lit(0), F.length("url")), lambda i: F.concat(*[F.get(signs, i + k) for k in range(order + 1)])))
    return urls.select(_url_id(F.col("url")).alias("id"), "verdict", F.explode(grams).alias("gram"))


def character_ratios(judged: DataFrame, grams: DataFrame, order: int = ORDER) -> DataFrame:
    """``(gram, ratio)``: log of how much likelier a character is in accepted than in rejected URLs.

    ``judged`` has ``gram`` and ``verdict``, a row per character.  A context of
    any length up to ``order`` weighs in with its own counts and leaves a share,
    the larger the more different characters follow it, to the next shorter one
    (Witten-Bell smoothing), so contexts never seen leave all of it.
    """
    sides = {ALLOW: "a", BLOCK: "b"}
    counts = stored(judged.groupBy("gram").agg(
        *[F.sum((F.col("verdict") == verdict).cast("long")).alias(side) for verdict, side in sides.items()]), "url-grams")
    model = grams.select("gram").distinct().withColumns({f"p_{side}": F.lit(UNSEEN) for side in sides.values()})
    for length in range(order + 1):
        tail = F.expr(f"right(gram, {length + 1})")
        seen = counts.groupBy(tail.alias("tail")).agg(*[F.sum(side).alias(side) for side in sides.values()])
        context = seen.groupBy(F.expr(f"left(tail, {length})").alias("context")).agg(
            *[F.sum(side).alias(f"n_{side}") for side in sides.values()],
            *[F.sum((F.col(side) > 0).cast("long")).alias(f"kinds_{side}") for side in sides.values()])
        model = model.withColumns({"tail": tail, "context": F.expr(f"left(right(gram, {length + 1}), {length})")})
        model = model.join(context, "context", "left").join(seen, "tail", "left")
        for side in sides.values():
            n, kinds, p = F.col(f"n_{side}"), F.col(f"kinds_{side}"), F.col(f"p_{side}")
            model = model.withColumn(
                f"p_{side}", F.when(n > 0, (F.coalesce(F.col(side), F.lit(0)) + kinds * p) / (n + kinds)).otherwise(p))
        model = model.select("gram", *[f"p_{side}" for side in sides.values()])
    return model.select("gram", F.log(F.col("p_a") / F.col("p_b")).alias("ratio"))


def calibrated_threshold(scored: DataFrame, steps: int = 400) -> float:
    """The score at which errors on ``scored(score, verdict)`` are fewest, both verdicts weighing the same.

    Scores are counted in ``steps`` equal steps between the extremes.  Without
    URLs of both verdicts the threshold is 0.
    """
    low, high, sides = scored.agg(F.min("score"), F.max("score"), F.countDistinct("verdict")).first()
    if sides < 2 or low == high:
        return 0.0
    step = F.least(F.floor((F.col("score") - low) / (high - low) * steps), F.lit(steps - 1)).alias("step")
    counts = {row.step: row for row in scored.groupBy(step).agg(
        F.sum((F.col("verdict") == ALLOW).cast("long")).alias("a"), F.sum((F.col("verdict") == BLOCK).cast("long")).alias("b")).collect()}
    accepted, rejected = sum(r.a for r in counts.values()), sum(r.b for r in counts.values())
    lost, passed, errors = 0, rejected, []
    for i in range(steps + 1):
        errors.append((lost / accepted + passed / rejected, i))
        if i in counts:
            lost, passed = lost + counts[i].a, passed - counts[i].b
    best = [i for error, i in errors if error == min(errors)[0]]
    return low + (high - low) * (best[0] + best[-1]) / 2 / steps


def judge_urls(pages: DataFrame, rules: dict[str, str] | None = None, url: str = "url", order: int = ORDER) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``url_score`` to ``pages``.

    Equal URLs are scored once.  Null URLs and those without ``://`` have no host,
    fit no rule and, like every URL when the rules judged none, are allowed with
    score 0.  Columns of these names in ``pages`` are replaced.
    """
    rules = RULES if rules is None else rules
    host, path = host_and_path(F.col(url))
    rows = pages.withColumns({"host": host, "path": path})
    rows = rows.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    by_rule = reduce(lambda found, item: found.when(F.col("rule") == item[0], F.lit(item[1])), rules.items(),
                     F.when(F.lit(False), F.lit(None).cast("string")))
    rows = rows.withColumn("verdict", by_rule)

    urls = rows.where(F.col("host") != "").select(F.col(url).alias("url"), "verdict").distinct()
    characters = stored(_characters(urls, order), "url-characters")
    unseen = F.pmod("id.a", F.lit(5)) == 0
    ratios = character_ratios(characters.where(F.col("verdict").isNotNull() & ~unseen), characters, order)
    scores = stored(characters.join(ratios, "gram").groupBy("id", "verdict").agg(F.avg("ratio").alias("score")), "url-scores")
    threshold = calibrated_threshold(scores.where(F.col("verdict").isNotNull() & unseen))

    packed = rows.drop("url_score").select(F.struct("*").alias("row"), _url_id(F.col(url)).alias("id"))
    judged = packed.join(scores.select("id", "score"), "id", "left").select(
        "row.*", F.when(F.col("row.host") != "", F.col("score")).alias("url_score"))
    judged = judged.withColumn("url_score", F.coalesce("url_score", F.lit(0.0)))
    by_model = F.when((F.col("url_score") >= threshold) | (F.col("host") == ""), ALLOW).otherwise(BLOCK)
    return judged.withColumn("verdict", F.coalesce("verdict", by_model))
