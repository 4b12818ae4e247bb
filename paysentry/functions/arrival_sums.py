"""Rolling sums bounded by both time and arrival order, which Spark window frames can't express.

Runs on executors, one Arrow batch at a time, with no dependencies on the rest of this package.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd


def sum_earlier_arrivals(
    chunks: Iterable[pd.DataFrame], measures: list[str], frame_seconds: int
) -> Iterator[pd.DataFrame]:
    """Yield rolling sums of `measures` for each `is_payment` row.

    Input must be sorted by `user_id`, then arrival order. The window frame covers the current row
    and the user's earlier rows in `[second - frame_seconds, second]`. To bound memory, the only
    state kept between chunks is the last user's per-second sums from `needed_from` onward.
    """
    state = []
    for chunk in chunks:
        pdf = pd.concat([*state, chunk], ignore_index=True)
        user_codes = pd.factorize(pdf["user_id"])[0]
        offset_seconds = pdf["second"].to_numpy() - pdf["second"].min()
        range_keys = (
            user_codes * (offset_seconds.max() + frame_seconds + 1) + offset_seconds
        )
        sums = _running_range_sums(
            range_keys, frame_seconds, pdf[measures].to_numpy(np.float64)
        )
        result = pdf[["arrival_seq", "user_id"]].join(
            pd.DataFrame(sums, columns=measures)
        )
        yield result[pdf["is_payment"]]

        last_row = pdf.iloc[-1]
        retained = pdf[
            (user_codes == user_codes[-1]) & (pdf["second"] >= last_row["needed_from"])
        ]
        aggs = dict.fromkeys(pdf.columns.drop("second"), "last") | dict.fromkeys(
            measures, "sum"
        )
        state = [
            retained.groupby("second", as_index=False)
            .agg(aggs)
            .assign(is_payment=False)
        ]


def _running_range_sums(
    keys: np.ndarray, lookback: int, values: np.ndarray
) -> np.ndarray:
    """Sum `values` over each row and the preceding rows with keys in `[key - lookback, key]`.

    Each range is decomposed into dyadic blocks of 1, 2, 4, ... distinct keys, at most two per
    level. A block contributes its cumulative sum as of that row. Requires one sort per level.
    """
    n_rows = len(keys)
    unique_keys, blocks = np.unique(keys, return_inverse=True)
    low = np.searchsorted(unique_keys, keys - lookback)
    high = blocks + 1
    sums = np.zeros_like(values)
    while (is_active := low < high).any():
        order = np.argsort(blocks, kind="stable")
        cumsums = (
            pd.DataFrame(values[order])
            .groupby(blocks[order], sort=False)
            .cumsum()
            .to_numpy()
        )
        block_row_keys = blocks[order] * n_rows + order
        for bound, target_block in ((low, low), (high, high - 1)):
            idx = np.flatnonzero(is_active & (bound % 2 == 1))
            latest = (
                np.searchsorted(
                    block_row_keys, target_block[idx] * n_rows + idx, "right"
                )
                - 1
            )
            found = (latest >= 0) & (
                block_row_keys[latest] // n_rows == target_block[idx]
            )
            sums[idx[found]] += cumsums[latest[found]]
        low = (low + 1) // 2
        high = high // 2
        blocks = blocks // 2
    return sums
