"""Mixing documents to target weights of domains they belong to softly.

A naive Bayes classifier over hashed words learns the domains from a labelled
table and gives every document a probability for each. The rates at which
documents enter the mix then solve a nonnegative least-squares problem: the
expected tokens of each domain, summed over all documents, shall equal the
targets. Each step of projected gradient descent is one aggregate over a
narrow table; everything is expressed with built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import free_name, written

BUCKETS = 4096  # hashed words a domain has a weight for
MAX_LABELLED = 20_000  # rows the classifier learns from, about; chosen by the hash of their text
STEPS = 40  # most steps of the descent
EVIDENCE = 5  # independent words a text counts as; more would make every membership all or nothing
TOLERANCE = 1e-3  # of each domain's target


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(F.lower(word)), F.lit(BUCKETS)).cast("int")


def word_weights(labelled: DataFrame, domains: list[str], text: str, domain: str) -> DataFrame:
    """Log-probabilities of each bucket: one row a bucket, one column ``w0``, ``w1``... a domain.

    At most ``BUCKETS`` rows. Learns from about ``MAX_LABELLED`` rows with a
    known domain and a text; without any, all domains weigh the same.
    """
    rows = labelled.where(F.col(domain).isin(domains) & F.col(text).isNotNull()).select(F.col(text).alias("text"), F.col(domain).alias("domain"))
    share = min(1.0, MAX_LABELLED / max(rows.count(), 1))
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    counts = chosen.select("domain", F.explode(F.split("text", " ")).alias("word")).groupBy(_bucket(F.col("word")).alias("bucket")).agg(
        *[F.sum((F.col("domain") == d).cast("double")).alias(f"c{i}") for i, d in enumerate(domains)]
    )
    every = labelled.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket")).join(counts, "bucket", "left").na.fill(0.0)
    totals = counts.agg(*[F.coalesce(F.sum(f"c{i}"), F.lit(0.0)) for i in range(len(domains))]).first()
    return every.select("bucket", *[F.log((F.col(f"c{i}") + 1) / (n + BUCKETS)).alias(f"w{i}") for i, n in enumerate(totals)])


def domain_posteriors(docs: DataFrame, weights: DataFrame, count: int, key: list[str], text: str = "text") -> DataFrame:
    """``key``, ``n_tokens`` (words between spaces) and the posterior of each domain ``p0``, ``p1``... of every row.

    ``key`` must tell rows apart. A null text is empty. Log-probabilities are
    averaged and count as at most ``EVIDENCE`` words, so a long mixed
    document keeps a soft membership.
    """
    words = docs.select(*key, F.explode(F.split(F.coalesce(F.col(text), F.lit("")), " ")).alias("word"))
    scores = words.select(*key, _bucket(F.col("word")).alias("bucket")).join(F.broadcast(weights), "bucket").groupBy(*key).agg(
        F.count("*").alias("n_tokens"), *[F.avg(f"w{i}").alias(f"w{i}") for i in range(count)]
    )
    evidence = F.least(F.col("n_tokens"), F.lit(EVIDENCE))
    top = F.greatest(*[F.col(f"w{i}") for i in range(count)]) if count > 1 else F.col("w0")
    odds = [F.exp(evidence * (F.col(f"w{i}") - top)) for i in range(count)]
    total = sum(odds[1:], odds[0])
    return scores.select(*key, "n_tokens", *[(o / total).alias(f"p{i}") for i, o in enumerate(odds)])


def fit_rates(posteriors: DataFrame, targets: list[float], min_rate: float = 0.0, tokens: float | None = None) -> Column:
    """The rate of each row of ``posteriors`` as an expression over its columns.

    ``tokens`` is the size of the mix; by default the smallest at which every
    domain can reach its share (``targets``, made to sum to one) with no rate
    below ``min_rate``, or the input's size if ``min_rate`` is 0. The descent
    takes each domain's error relative to its tokens in the input, which
    leaves the problem's solution as it is and makes few steps enough.
    """
    domains = range(len(targets))
    expected = [F.coalesce(F.sum(F.col("n_tokens") * F.col(f"p{i}")), F.lit(0.0)) for i in domains]
    have = posteriors.agg(*expected).first()
    shares = [t / sum(targets) if h > 0 else 0.0 for t, h in zip(targets, have)]
    least = max([min_rate * h / s for h, s in zip(have, shares) if s > 0], default=0.0)
    size = tokens if tokens is not None else max(least, sum(have) if min_rate == 0 else 0.0)
    goal = [size * s / (sum(shares) or 1.0) for s in shares]

    rate = F.lit(1.0)
    for _ in range(STEPS):
        got = posteriors.select("n_tokens", *[f"p{i}" for i in domains], rate.alias("rate")).agg(
            *[F.coalesce(F.sum(F.col("rate") * F.col("n_tokens") * F.col(f"p{i}")), F.lit(0.0)) for i in domains]
        ).first()
        if all(abs(g - w) <= TOLERANCE * max(w, 1.0) for g, w in zip(got, goal)):
            break
        pull = [(g - w) / h if h > 0 else 0.0 for g, w, h in zip(got, goal, have)]
        rate = F.greatest(F.lit(min_rate), rate - sum((F.col(f"p{i}") * p for i, p in enumerate(pull)), F.lit(0.0)))
    return rate


def mix(docs: DataFrame, weights: dict[str, float], labelled: DataFrame, domain: str, key: list[str], text: str = "text", min_rate: float = 0.0) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``n_tokens``, ``posteriors`` by domain, ``rate`` and ``copies``.

    ``weights`` names the domains and their target shares of all tokens;
    ``labelled`` has texts and their ``domain``. ``copies`` rounds the rate up
    or down by a hash of the key, so that its expectation is the rate. An
    empty table gives an empty result.
    """
    domains = sorted(weights)
    learnt = word_weights(labelled, domains, text, domain)
    posteriors = written(domain_posteriors(docs, learnt, len(domains), key, text), "domain-posteriors")
    rate = fit_rates(posteriors, [weights[d] for d in domains], min_rate)
    draw = F.pmod(F.xxhash64(F.lit("mix"), *key), F.lit(1 << 30)) / float(1 << 30)
    named = F.map_from_arrays(F.array(*map(F.lit, domains)), F.array(*[F.col(f"p{i}") for i in range(len(domains))]))
    rated = posteriors.withColumn("rate", rate)
    return rated.select(*key, "n_tokens", named.alias("posteriors"), "rate", F.floor(F.col("rate") + draw).cast("int").alias("copies"))


def repeated_to_weights(docs: DataFrame, weights: dict[str, float], labelled: DataFrame, domain: str, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """``docs`` with rows repeated so that the domains' tokens match ``weights``; every row stays at least once.

    Rows are told apart by ``id_column`` and a hash of their text; rows equal
    in both are repeated alike.
    """
    row, many = free_name(docs, "row_key"), free_name(docs, "copies")
    keyed = docs.withColumn(row, F.struct(F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("id"), F.coalesce(F.xxhash64(text), F.lit(0)).alias("text")))
    copies = mix(keyed, weights, labelled, domain, [row], text, min_rate=1.0).select(row, F.col("copies").alias(many))
    return keyed.join(copies, row).withColumn(many, F.explode(F.sequence(F.lit(1), F.greatest(F.col(many), F.lit(1))))).select(*docs.columns)
