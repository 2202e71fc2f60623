"""Counts the crosses of one slice of impressions, and scores them with the rates that were found for its crosses."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Crosses looked up at a time.
CROSSES_PER_STEP = 2_000_000


def _lists(column: pa.ChunkedArray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and length of each row's word list, and each word's place in ``known`` (-1 where it isn't there)."""
    sizes = pc.list_value_length(column).to_numpy().astype(np.int64)
    words = pc.list_flatten(column).to_numpy()
    places = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return np.cumsum(sizes) - sizes, sizes, np.where(known[places] == words, places, -1)


def _crosses(rows: pa.Table, users: np.ndarray, ads: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Some row numbers at a time, with the crosses of each as ``place in users * len(ads) + place in ads``, or -1."""
    user_start, user_size, user = _lists(rows["users"], users)
    ad_start, ad_size, ad = _lists(rows["ads"], ads)
    # Rows with equally many words form one dense block.
    shapes, shape_of = np.unique(np.stack([user_size, ad_size]), axis=1, return_inverse=True)
    by_shape = np.split(np.argsort(shape_of, kind="stable"), np.cumsum(np.bincount(shape_of))[:-1])
    for (u, a), members in zip(shapes.T, by_shape):
        step = max(1, CROSSES_PER_STEP // (u * a))
        for part in (members[i:i + step] for i in range(0, len(members), step)):
            us = user[user_start[part][:, None] + np.arange(u)][:, :, None]
            as_ = ad[ad_start[part][:, None] + np.arange(a)][:, None, :]
            yield part, np.where((us < 0) | (as_ < 0), -1, us * len(ads) + as_).reshape(len(part), -1)


def _summed(parts: list[pa.Table]) -> pa.Table:
    sums = pa.concat_tables(parts).group_by("cross", use_threads=False).aggregate([("clicks", "sum"), ("shows", "sum"), ("asked", "max")])
    return sums.select(["cross", "clicks_sum", "shows_sum", "asked_max"]).rename_columns(["cross", "clicks", "shows", "asked"])


def _count(rows: pa.Table, clicks: np.ndarray, shows: np.ndarray, asked: np.ndarray) -> pa.Table:
    """``user, ad, clicks, shows, asked`` of each different cross, given these of each row; one row that asks for a cross is enough."""
    users, ads = (np.unique(pc.list_flatten(rows[side]).to_numpy()) for side in ("users", "ads"))
    parts: list[pa.Table] = []
    for part, found in _crosses(rows, users, ads):
        each = found.shape[1]
        parts.append(_summed([pa.table({"cross": found.ravel()} | {name: np.repeat(of_row[part], each) for name, of_row in
                                                                    (("clicks", clicks), ("shows", shows), ("asked", asked))})]))
        if len(parts) > 8:
            parts = [_summed(parts)]
    # In order of the crosses, neighbors have equal words, which makes the shuffled blocks small.
    sums = _summed(parts).sort_by("cross")
    cross = sums["cross"].to_numpy()
    return pa.table({"user": users[cross // len(ads)], "ad": ads[cross % len(ads)], "clicks": sums["clicks"], "shows": sums["shows"],
                     "asked": sums["asked"]})


def _weights(rows: pa.Table, clicks: pa.Table) -> pa.ChunkedArray:
    """The click weight of each row, null without a click, given ``cid, weight`` of clicks."""
    return clicks["weight"].cast(pa.int64()).take(pc.index_in(rows["cid"], clicks["cid"].combine_chunks(), skip_nulls=True))


def count_slice(rows: pa.Table, clicks: pa.Table) -> pa.Table:
    """``slice, user, ad, clicks, shows`` of the crosses of rows with word lists ``users`` and ``ads``, given ``cid, weight`` of clicks.

    Only rows that are ``counted`` add clicks and shows.  The slice is null for a cross that no row has which is ``scored``.
    """
    if not rows.num_rows:
        return pa.table({"slice": pa.array([], pa.int32())} | {c: pa.array([], pa.int64()) for c in ("user", "ad", "clicks", "shows")})
    weight, counted = _weights(rows, clicks), rows["counted"].to_numpy()
    sums = _count(rows, weight.fill_null(0).to_numpy() * counted, weight.fill_null(1).to_numpy() * counted, rows["scored"].to_numpy().astype(np.int8))
    return _with_slice(rows, sums).select(["slice", "user", "ad", "clicks", "shows"])


def _with_slice(rows: pa.Table, crosses: pa.Table) -> pa.Table:
    of = np.full(crosses.num_rows, rows["slice"][0].as_py(), dtype=np.int32)
    return crosses.append_column("slice", pa.array(of, mask=crosses["asked"].to_numpy() == 0))


def ask_slice(rows: pa.Table) -> pa.Table:
    """``slice, user, ad``: the different crosses of the rows of a slice."""
    none = np.zeros(rows.num_rows, dtype=np.int64)
    return _with_slice(rows, _count(rows, none, none, none + 1)).select(["slice", "user", "ad"])


def score_slice(rows: pa.Table, rates: pa.Table) -> pa.Table:
    """``cid, day, matched, score`` for rows with word lists ``users`` and ``ads``, given ``user, ad, rate`` of crosses.

    The rates of a row are added in ascending order, so rows with the same rates get bit-equal scores.
    """
    matched = np.zeros(rows.num_rows, dtype=np.int32)
    total = np.zeros(rows.num_rows)
    if rows.num_rows and rates.num_rows:
        users, user_at = np.unique(rates["user"].to_numpy(), return_inverse=True)
        ads, ad_at = np.unique(rates["ad"].to_numpy(), return_inverse=True)
        keys = user_at * len(ads) + ad_at
        order = np.argsort(keys)
        keys, values = keys[order], rates["rate"].to_numpy()[order]
        for part, wanted in _crosses(rows, users, ads):
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            found = keys[at] == wanted
            matched[part] = found.sum(axis=1)
            total[part] = np.cumsum(np.sort(np.where(found, values[at], 0.0), axis=1), axis=1)[:, -1]
    score = pa.array(total / np.maximum(matched, 1), mask=matched == 0)
    return pa.table({"cid": rows["cid"], "day": rows["day"], "matched": pa.array(matched), "score": score})


def score_clicked_slice(rows: pa.Table, found: pa.Table) -> pa.Table:
    """``cid, day, matched, score, weight`` of the rows that are ``scored``; ``found`` has rates of crosses and, without a rate, clicks."""
    rows = rows.filter(rows["scored"])
    scores = score_slice(rows, found.filter(found["rate"].is_valid()))
    return scores.append_column("weight", _weights(rows, found.filter(found["rate"].is_null())).cast(pa.int32()))
