"""The current GLN register, its organisation hierarchy, and requester reach.

Register merge. Every mutation of a GLN is reduced to its winner, the
greatest (change_date_time, file_modified, source_file, row_idx). ``max`` is
associative, commutative and idempotent, so folding deliveries into the
stored state in any order, once or repeatedly, gives the same state. Ended
GLNs stay in the state as tombstones, so a late, older delivery cannot bring
an ended GLN back; the register is the state without tombstones.

Hierarchy. Roots are found by pointer jumping: each round joins the table to
itself and doubles the distance every unresolved GLN looks ahead, so chains
of length d resolve in about log2(d) rounds of distributed joins, each over
the GLNs still unresolved. Lineage is cut every round by a reliable
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from florin.functions.text import strip_ws
from florin.operators.cleaning import expired

_GLN_OK = r"\A[0-9]{13}\z"


def normalise_gln(c) -> F.Column:
    """Stripped of white space and of one final '.0'."""
    return F.regexp_replace(strip_ws(c), F.lit(r"\.0\z"), F.lit(""))


def valid_gln(c) -> F.Column:
    return F.coalesce(c.rlike(_GLN_OK), F.lit(False))


_WINNER_FIELDS = ["change_date_time", "file_modified", "source_file", "row_idx"]
_CARRIED = ["company_name", "expiry_date", "GLN_company_address_code_organisation"]


def mutations_by_gln(rows: DataFrame):
    """(keyed, quarantined): rows with a valid GLN key, and those without one."""
    keyed = rows.withColumn("gln", normalise_gln("GLN_company_address_code"))
    ok = valid_gln(F.col("gln"))
    return keyed.filter(ok), keyed.filter(~ok).drop("gln")


def winners(keyed: DataFrame) -> DataFrame:
    """One state row per GLN: the winning mutation (ended ones included)."""
    best = F.max(F.struct(*[F.col(c) for c in _WINNER_FIELDS + _CARRIED]))
    return (keyed.groupBy("gln").agg(best.alias("w"))
            .select("gln", *[F.col(f"w.{c}").alias(c) for c in _WINNER_FIELDS + _CARRIED]))


def merge_state(state: DataFrame | None, keyed_delivery: DataFrame) -> DataFrame:
    """Fold one or many deliveries into the stored state (insert, update, delete)."""
    incoming = winners(keyed_delivery)
    if state is None:
        return incoming
    both = state.select(*incoming.columns).unionByName(incoming)
    best = F.max(F.struct(*[F.col(c) for c in _WINNER_FIELDS + _CARRIED]))
    return (both.groupBy("gln").agg(best.alias("w"))
            .select("gln", *[F.col(f"w.{c}").alias(c) for c in _WINNER_FIELDS + _CARRIED]))


def register_view(state: DataFrame) -> DataFrame:
    """GLNs in the register: the winner carries no expiry date."""
    return state.filter(~expired("expiry_date"))


def parent_links(register: DataFrame) -> DataFrame:
    """(gln, parent): the organisation GLN when it is 13 digits, differs and is registered."""
    parent = normalise_gln("GLN_company_address_code_organisation")
    cand = register.select("gln", parent.alias("parent"))
    known = register.select(F.col("gln").alias("_known"))
    ok = valid_gln(F.col("parent")) & (F.col("parent") != F.col("gln"))
    linked = cand.join(known, cand["parent"] == known["_known"], "left")
    return linked.select("gln", F.when(ok & F.col("_known").isNotNull(), F.col("parent"))
                         .alias("parent"))


def _sizes(state: DataFrame) -> tuple[int, int]:
    """(all GLNs, unresolved GLNs) of a stored state, in one pass."""
    row = state.agg(F.count(F.lit(1)).alias("n"),
                    F.count(F.when(~F.col("done"), 1)).alias("open")).first()
    return int(row["n"]), int(row["open"])


def organisation_roots(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Root, depth and cycle flag of every GLN by pointer jumping.

    State per GLN: ``anc`` (the GLN reached so far), ``dist`` (steps to it) and
    ``done`` (``anc`` has no parent). One round replaces ``anc`` by the state
    of ``anc``. When a round resolves no new GLN, every unresolved one lies on
    or leads into a cycle: a chain without cycle of length d > 2^k would hold
    a GLN of depth in (2^(k-1), 2^k], which round k resolves.

    Only unresolved GLNs take part in a round's join; resolved ones pass
    through.
    Every ``anc`` is a GLN of the state by construction (parents are
    registered GLNs), so the join is an inner one; each round checks that no
    GLN was lost or repeated.
    """
    state = links.select(
        "gln",
        F.coalesce("parent", "gln").alias("anc"),
        F.when(F.col("parent").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("dist"),
        F.col("parent").isNull().alias("done"),
    ).checkpoint()
    total, open_count = _sizes(state)
    while open_count:
        open_rows = state.filter(~F.col("done"))
        nxt = state.select(F.col("gln").alias("_g"), F.col("anc").alias("_anc"),
                           F.col("dist").alias("_dist"), F.col("done").alias("_done"))
        stepped = nxt.join(open_rows, open_rows["anc"] == nxt["_g"]).select(
            "gln", F.col("_anc").alias("anc"), (F.col("dist") + F.col("_dist")).alias("dist"),
            F.col("_done").alias("done"))
        state = state.filter(F.col("done")).unionByName(stepped).checkpoint()
        n, new_open = _sizes(state)
        if n != total:
            raise RuntimeError(f"pointer jumping changed the number of GLNs: {total} -> {n}")
        if new_open == open_count:
            break
        open_count = new_open
    return state.select(
        "gln",
        F.when(F.col("done"), F.col("anc")).alias("root_gln"),
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
        (~F.col("done")).alias("in_cycle"),
    )


def distinct_per_group(rows: DataFrame, group: str, value: str, lg_k: int = 14,
                       exact_below: int = 200) -> DataFrame:
    """Rows and distinct ``value``s per ``group``: an HLL sketch estimate, made exact
    for groups whose estimate is small.

    The sketch is a fixed-size, mergeable partial aggregate, so a hot group
    never gathers its values in one task; with lgConfigK 14 its relative
    error is about 0.8%. Groups estimated below ``exact_below`` are recounted
    exactly from their (group, value) pairs, which are few by construction.
    """
    est = rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), lg_k)).alias("_est"))
    small = est.filter(F.col("_est") < exact_below).select(group)
    exact = (rows.filter(F.col(value).isNotNull())
             .join(small, group, "left_semi")
             .groupBy(group).agg(F.countDistinct(value).alias("_exact")))
    return (est.join(exact, group, "left")
            .select(group, "rows",
                    F.coalesce("_exact", F.when(F.col("_est") < exact_below, F.lit(0))
                               .otherwise(F.col("_est"))).cast("bigint").alias("glns")))
