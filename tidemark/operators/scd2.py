"""Type 2 slowly changing dimension.

A version of a product holds its values over the half-open interval
``[valid_from, valid_to)``; ``valid_to`` is NULL and ``is_current`` true while it
is open. Rules:

* The first run opens one version per product at ``created_at``.
* Later, a product with no current version is an INSERT. One with a current
  version is an UPDATE when a tracked column differs; by default a NULL on
  either side counts as equal (``null_safe=False``), with ``null_safe=True`` a
  value going to or from NULL is a change too.
* Timestamp guards: an INSERT or UPDATE with a NULL ``updated_at``, and an
  UPDATE whose ``updated_at`` is not later than the current ``valid_from``, is
  refused and changes nothing.
* An UPDATE closes the current version at the new ``updated_at`` and opens one
  there; an INSERT opens one at ``updated_at``. A change only to untracked
  columns leaves the stored row as it is. Products missing from a batch stay
  current: the dimension never deletes.
* ``surrogate_key`` is the MD5 of the product id and ``valid_from``.

Two ways to compute it, with equal results:

* :func:`merge_batch` is one daily run: it merges one batch into the open
  versions with one full outer join and says which versions it leaves open,
  which it closes and which rows it refuses. The closed history takes no part.
* :func:`rebuild` replays many batches at once: one shuffle on the product key,
  then each product's dated rows are folded in date order with Spark's
  ``aggregate`` higher-order function. Its work per product grows in proportion
  to the number of batches, never with the size of the data.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.keys import surrogate_key

DIMENSION_COLUMNS = (
    "surrogate_key", "product_id", "title", "category", "brand", "price",
    "description", "url", "availability", "currency", "created_at",
    "updated_at", "valid_from", "valid_to", "is_current", "uniq_id",
)
INSERT, UPDATE, NO_CHANGE = "INSERT", "UPDATE", "NO_CHANGE"
KEPT, OPENED, CLOSED, REFUSED = "kept", "opened", "closed", "refused"


@dataclass(frozen=True)
class HistorySpec:
    """What a history tracks: key, compared columns, timestamps, NULL rule."""

    key: str = "product_id"
    tracked: tuple[str, ...] = ("title", "price", "description", "category")
    created: str = "created_at"
    updated: str = "updated_at"
    null_safe: bool = False
    columns: tuple[str, ...] = DIMENSION_COLUMNS


PRODUCT_SPEC = HistorySpec()


def differs(new: Column, old: Column, null_safe: bool) -> Column:
    """True when ``new`` is a change from ``old``.

    Default: both non-NULL and unequal. ``null_safe``: not equal-or-both-NULL.
    """
    if null_safe:
        return ~new.eqNullSafe(old)
    return F.coalesce(new != old, F.lit(False))


def any_differs(new: dict[str, Column], old: dict[str, Column], spec: HistorySpec) -> Column:
    out = F.lit(False)
    for c in spec.tracked:
        out = out | differs(new[c], old[c], spec.null_safe)
    return out


def _version_select(df: DataFrame, spec: HistorySpec, valid_from: Column, valid_to: Column,
                    is_current: Column) -> DataFrame:
    values = {
        "surrogate_key": surrogate_key(F.col(spec.key), valid_from),
        "valid_from": valid_from,
        "valid_to": valid_to.cast("timestamp_ntz"),
        "is_current": is_current,
    }
    return df.select(*[(values[c] if c in values else F.col(c)).alias(c) for c in spec.columns])


# ---------------------------------------------------------------- daily run


def initial_load(batch: DataFrame, spec: HistorySpec = PRODUCT_SPEC) -> DataFrame:
    """First run: every product with a ``created_at`` opens a current version
    valid from it."""
    rows = batch.filter(F.col(spec.created).isNotNull())
    return _version_select(rows, spec, F.col(spec.created), F.lit(None), F.lit(True))


def current_rows(dim: DataFrame) -> DataFrame:
    """The open versions."""
    return dim.filter(F.col("is_current"))


def classify_changes(batch: DataFrame, current: DataFrame, spec: HistorySpec = PRODUCT_SPEC) -> DataFrame:
    """Each batch row with ``change_type`` (INSERT, UPDATE or NO_CHANGE),
    ``current_surrogate_key`` and ``current_valid_from`` of its current version,
    ``guard_reason`` (why an INSERT or UPDATE is refused, else NULL) and the
    whole current version as the struct ``current``.

    One left equi-join on the key; the current version rides along so closing
    it needs no second join.
    """
    cur = current.select(F.col(spec.key).alias("__key"), F.struct(*current.columns).alias("current"))
    joined = batch.join(cur, batch[spec.key] == cur["__key"], "left").drop("__key")
    has_current = F.col("current").isNotNull()
    new = {c: F.col(c) for c in spec.tracked}
    old = {c: F.col("current")[c] for c in spec.tracked}
    change = (F.when(~has_current, F.lit(INSERT))
               .when(any_differs(new, old, spec), F.lit(UPDATE))
               .otherwise(F.lit(NO_CHANGE)))
    updated = F.col(spec.updated)
    current_from = F.col("current")["valid_from"]
    reason = (F.when(change == NO_CHANGE, F.lit(None).cast("string"))
               .when(updated.isNull(), F.lit("null_updated_at"))
               .when((change == UPDATE) & (updated <= current_from), F.lit("not_after_current")))
    return joined.select(
        *batch.columns,
        change.alias("change_type"),
        F.col("current")["surrogate_key"].alias("current_surrogate_key"),
        current_from.alias("current_valid_from"),
        reason.alias("guard_reason"),
        "current",
    )


def changeset(classified: DataFrame, spec: HistorySpec = PRODUCT_SPEC) -> DataFrame:
    """The rows one batch adds or rewrites: for each accepted UPDATE the closed
    former version and the new one, for each accepted INSERT the new one."""
    accepted = classified.filter(F.col("change_type").isin(INSERT, UPDATE) & F.col("guard_reason").isNull())
    opened = _version_select(accepted, spec, F.col(spec.updated), F.lit(None), F.lit(True))
    updates = accepted.filter(F.col("change_type") == UPDATE)
    closed = updates.select(
        *[(F.col(spec.updated) if c == "valid_to" else F.lit(False) if c == "is_current"
           else F.col("current")[c]).alias(c) for c in spec.columns]
    )
    return closed.unionByName(opened)


def upsert(target: DataFrame, updates: DataFrame, key: str | list[str]) -> DataFrame:
    """Rows of ``updates`` replace target rows with the same key; other target
    rows are kept; new keys are inserted. New columns of ``updates`` are added,
    NULL for the kept rows, and no column is dropped."""
    keys = [key] if isinstance(key, str) else list(key)
    kept = target.join(updates.select(*keys), keys, "left_anti").select(*target.columns)
    return kept.unionByName(updates, allowMissingColumns=True)


def first_batch(batch: DataFrame, spec: HistorySpec = PRODUCT_SPEC) -> DataFrame:
    """The first run in the form of :func:`merge_batch`: the initial load, and
    products without a ``created_at`` refused."""
    opened = initial_load(batch, spec).withColumns({"part": F.lit(OPENED), "reason": F.lit(None).cast("string")})
    refused = refused_rows(batch.filter(F.col(spec.created).isNull()), "null_created_at", spec)
    return opened.unionByName(refused)


def refused_rows(batch: DataFrame, reason: str, spec: HistorySpec = PRODUCT_SPEC) -> DataFrame:
    """Batch rows that a run must not use, in the form of :func:`merge_batch`."""
    rows = _version_select(batch, spec, F.lit(None).cast("timestamp_ntz"), F.lit(None), F.lit(None).cast("boolean"))
    return rows.withColumns({"part": F.lit(REFUSED), "reason": F.lit(reason)})


def moving_keys(current: DataFrame, batch: DataFrame, spec: HistorySpec = PRODUCT_SPEC) -> DataFrame:
    """Keys of the batch rows that are an INSERT or UPDATE of the open versions,
    refused or not: :func:`merge_batch` leaves the versions of all other keys as
    they are. Texts are compared by their MD5, so that only short rows are joined."""
    texts = {c for c, kind in batch.dtypes if kind == "string"}

    def brief(c: str) -> Column:
        return F.unhex(F.md5(F.col(c))) if c in texts else F.col(c)

    cur = current.select(F.col(spec.key).alias("__key"), *[brief(c).alias(f"__old_{c}") for c in spec.tracked])
    new = batch.select(spec.key, *[brief(c).alias(f"__new_{c}") for c in spec.tracked])
    joined = new.join(cur, new[spec.key] == cur["__key"], "left")
    changed = any_differs({c: F.col(f"__new_{c}") for c in spec.tracked}, {c: F.col(f"__old_{c}") for c in spec.tracked}, spec)
    return joined.filter(F.col("__key").isNull() | changed).select(spec.key)


def merge_batch(current: DataFrame, batch: DataFrame, spec: HistorySpec = PRODUCT_SPEC) -> DataFrame:
    """What one daily run makes of the open versions and a batch: the columns of
    ``current`` with ``part`` and ``reason``.

    ``part`` is 'kept' or 'opened' for versions open after the run, 'closed' for
    those it ended and 'refused' for batch rows that the timestamp guards refuse, whose
    ``reason`` is 'null_updated_at' or 'not_after_current' and whose version
    columns are NULL. One full outer join on the key (a single shuffle); each
    joined row emits the rows it leaves through ``inline``.
    """
    cols = current.columns
    types = dict(current.dtypes)
    cur = current.select(F.col(spec.key).alias("__key"), F.struct(*cols).alias("current"))
    b = batch.select(*[F.col(c).alias(f"__b_{c}") for c in batch.columns])
    joined = b.join(cur, b[f"__b_{spec.key}"] == cur["__key"], "full_outer")

    in_batch = F.col(f"__b_{spec.key}").isNotNull()
    has_current = F.col("current").isNotNull()
    new = {c: F.col(f"__b_{c}") for c in spec.tracked}
    old = {c: F.col("current")[c] for c in spec.tracked}
    updated = F.col(f"__b_{spec.updated}")
    change = (F.when(~has_current, F.lit(INSERT))
               .when(any_differs(new, old, spec), F.lit(UPDATE))
               .otherwise(F.lit(NO_CHANGE)))
    refusal = (F.when(~in_batch | (F.col("__change") == NO_CHANGE), F.lit(None).cast("string"))
                .when(updated.isNull(), F.lit("null_updated_at"))
                .when((F.col("__change") == UPDATE) & (updated <= F.col("current")["valid_from"]),
                      F.lit("not_after_current")))
    # columns of their own, so that the rows below do not each repeat the comparisons
    joined = joined.withColumn("__change", change).withColumn("__reason", refusal).withColumn(
        "__accepted", in_batch & (F.col("__change") != NO_CHANGE) & F.col("__reason").isNull())
    reason, accepted = F.col("__reason"), F.col("__accepted")
    batch_cols = set(batch.columns)

    def row(part: str, why, values: dict, otherwise):
        return F.struct(*[(values[c] if c in values else otherwise(c)).cast(types[c]).alias(c) for c in cols],
                        F.lit(part).alias("part"), why.alias("reason"))

    def of_current(c: str):
        return F.col("current")[c]

    def of_batch(c: str):
        return F.col(f"__b_{c}") if c in batch_cols else F.lit(None)

    none = F.lit(None)
    opened = {"surrogate_key": surrogate_key(F.col(f"__b_{spec.key}"), updated), "valid_from": updated,
              "valid_to": none, "is_current": F.lit(True)}
    emitted = F.array(
        F.when(has_current & ~accepted, row(KEPT, none.cast("string"), {}, of_current)),
        F.when(has_current & accepted, row(CLOSED, none.cast("string"),
                                           {"valid_to": updated, "is_current": F.lit(False)}, of_current)),
        F.when(accepted, row(OPENED, none.cast("string"), opened, of_batch)),
        F.when(reason.isNotNull(), row(REFUSED, reason, dict.fromkeys(opened, none), of_batch)),
    )
    return joined.select(F.inline(F.filter(emitted, lambda r: r.isNotNull())))


def apply_batch(target: DataFrame | None, batch: DataFrame, spec: HistorySpec = PRODUCT_SPEC) -> DataFrame:
    """One daily run of the whole dimension: the initial load when there is no
    target yet, otherwise the batch merged into the current versions by
    :func:`merge_batch`. The closed history is passed through untouched. The
    result equals :func:`changeset` merged into the target by surrogate key.
    """
    if target is None:
        return initial_load(batch, spec)
    merged = merge_batch(current_rows(target), batch, spec).filter(F.col("part") != REFUSED)
    return target.filter(~F.col("is_current")).unionByName(merged.drop("part", "reason"))


# ---------------------------------------------------------------- rebuild

_DECISION = (
    "struct<change_type:string,guard_reason:string,current_valid_from:timestamp_ntz,"
    "accepted:boolean,valid_from:timestamp_ntz>"
)
FOLD_BLOCK = 32  # dates


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _fold(elems: Column, spec: HistorySpec, first_date: Column, tracked_types: dict[str, str]) -> Column:
    """Fold one product's rows, sorted by date, into per-row decisions.

    The rows are taken in blocks of ``FOLD_BLOCK``. Only the current version
    passes from block to block, so no step copies the decisions of all earlier
    dates and the work grows in proportion to the dates.
    """
    empty = F.expr(f"cast(array() as array<{_DECISION}>)")
    unopened = F.struct(
        F.lit(False).alias("has"),
        *[F.lit(None).cast(tracked_types[c]).alias(c) for c in spec.tracked],
        F.lit(None).cast("timestamp_ntz").alias("cur_from"),
    )

    def decide(current: Column, x: Column) -> Column:
        initial = x["extract_date"] == first_date
        new = {c: x[c] for c in spec.tracked}
        old = {c: current[c] for c in spec.tracked}
        updated = x[spec.updated]
        change = (F.when(~current["has"], F.lit(INSERT))
                   .when(any_differs(new, old, spec), F.lit(UPDATE))
                   .otherwise(F.lit(NO_CHANGE)))

        def judged(change: Column) -> Column:
            reason = (F.when(initial, F.when(x[spec.created].isNull(), F.lit("null_created_at")))
                       .when(change == NO_CHANGE, F.lit(None).cast("string"))
                       .when(updated.isNull(), F.lit("null_updated_at"))
                       .when((change == UPDATE) & (updated <= current["cur_from"]), F.lit("not_after_current")))
            accepted = (change != NO_CHANGE) & reason.isNull()
            return F.struct(
                change.alias("change_type"),
                reason.alias("guard_reason"),
                current["cur_from"].alias("current_valid_from"),
                accepted.alias("accepted"),
                F.when(accepted, F.when(initial, x[spec.created]).otherwise(updated)).alias("valid_from"),
            )

        return _let(change, judged)

    def step(acc: Column, x: Column) -> Column:
        current = acc["current"]

        def moved(d: Column) -> Column:
            opened = F.struct(F.lit(True).alias("has"), *[x[c].alias(c) for c in spec.tracked],
                              d["valid_from"].alias("cur_from"))
            return F.struct(F.when(d["accepted"], opened).otherwise(current).alias("current"),
                            F.concat(acc["out"], F.array(d)).alias("out"))

        return _let(decide(current, x), moved)

    def fold_block(acc: Column, block: Column) -> Column:
        start = F.struct(acc["current"].alias("current"), empty.alias("out"))
        return _let(F.aggregate(block, start, step), lambda done: F.struct(
            done["current"].alias("current"), F.concat(acc["out"], F.array(done["out"])).alias("out")))

    blocks = F.transform(F.sequence(F.lit(1), F.size(elems), F.lit(FOLD_BLOCK)),
                         lambda at: F.slice(elems, at, F.lit(FOLD_BLOCK)))
    none = F.expr(f"cast(array() as array<array<{_DECISION}>>)")
    start = F.struct(unopened.alias("current"), none.alias("out"))
    return F.flatten(F.aggregate(blocks, start, fold_block)["out"])


def fold_batches(batches: DataFrame, first_date, spec: HistorySpec = PRODUCT_SPEC) -> DataFrame:
    """Group guarded batches (one row per date and key) by key and fold them.

    Returns ``key, elems, decisions``: the key's rows sorted by date and, aligned
    with them, what the daily runs would have done with each row. Rows dated
    before ``first_date`` are ignored; ``first_date`` is the initial load.
    """
    batches = batches.filter(F.col("extract_date") >= F.lit(first_date))
    others = [c for c in batches.columns if c not in (spec.key, "extract_date")]
    types = dict(batches.dtypes)
    tracked_types = {c: types[c] for c in spec.tracked}
    grouped = batches.groupBy(spec.key).agg(
        F.array_sort(F.collect_list(F.struct("extract_date", *others))).alias("elems"))
    decisions = _fold(F.col("elems"), spec, F.lit(first_date).cast("date"), tracked_types)
    return grouped.select(spec.key, "elems", decisions.alias("decisions"))


def trace(folded: DataFrame, spec: HistorySpec = PRODUCT_SPEC) -> DataFrame:
    """One row per key and date: the row's values and the run's decision."""
    zipped = F.arrays_zip(F.col("elems").alias("e"), F.col("decisions").alias("d"))
    return (folded.select(spec.key, F.explode(zipped).alias("z"))
                  .select(spec.key, "z.e.*", "z.d.*")
                  .withColumn("current_surrogate_key",
                              F.when(F.col("current_valid_from").isNotNull(),
                                     surrogate_key(F.col(spec.key), F.col("current_valid_from")))))


def versions(folded: DataFrame, spec: HistorySpec = PRODUCT_SPEC) -> DataFrame:
    """The dimension the folded runs produce: one row per accepted row, ending
    where the product's next accepted row starts."""
    zipped = F.arrays_zip(F.col("elems").alias("e"), F.col("decisions").alias("d"))
    kept = F.filter(zipped, lambda z: z["d"]["accepted"])
    ended = F.transform(kept, lambda z, i: F.struct(
        z["e"].alias("e"),
        z["d"]["valid_from"].alias("valid_from"),
        F.try_element_at(kept, i + 2)["d"]["valid_from"].alias("valid_to"),
    ))
    rows = folded.select(spec.key, F.explode(ended).alias("v")).select(spec.key, "v.e.*", "v.valid_from", "v.valid_to")
    return _version_select(rows, spec, F.col("valid_from"), F.col("valid_to"), F.col("valid_to").isNull())


def rebuild(batches: DataFrame, first_date, spec: HistorySpec = PRODUCT_SPEC) -> DataFrame:
    """The whole dimension from all guarded batches at once (see module doc)."""
    return versions(fold_batches(batches, first_date, spec), spec)
