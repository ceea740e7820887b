"""Expressions for returns and statistics that handle null, zero and constant values."""


def finite(value: str) -> str:
    """Cast ``value`` to double; null if it is NaN, infinite or non-numeric."""
    number = f"try_cast({value} AS double)"
    return f"IF(abs({number}) < double('inf'), {number}, NULL)"


def relative_change(start: str, end: str) -> str:
    """Compute ``(end - start) / start``; null if ``start`` is zero."""
    return f"try_divide(({end}) - ({start}), {start})"


def holding_return(entry_price: str, exit_price: str) -> str:
    """Compute a position's return; null if either price is zero (bad data, not a total loss)."""
    return f"IF({exit_price} <> 0, {relative_change(entry_price, exit_price)}, NULL)"


def win_rate(value: str) -> str:
    """Build an aggregate for the fraction of non-null values that are strictly positive."""
    return f"avg(double({value} > 0))"


def has_variation(value: str, window: str = "") -> str:
    """Build an aggregate that checks for at least two distinct values."""
    return f"(min({value}) {window} < max({value}) {window})"


def sample_std(value: str, window: str = "") -> str:
    """Build a sample standard deviation aggregate: null for one value, exactly 0 if all are equal.

    Merging partial aggregates can leave a tiny nonzero deviation for equal values, which would
    inflate any score divided by it. Pass an ``OVER`` clause as ``window`` to get a window function.
    """
    return (
        f"CASE WHEN {has_variation(value, window)} THEN stddev_samp({value}) {window} "
        f"WHEN count({value}) {window} > 1 THEN 0D END"
    )


def standard_score(value: str, centre: str, scale: str) -> str:
    """Compute the z-score ``(value - centre) / scale``; 0 if ``scale`` is zero."""
    return (
        f"CASE WHEN {value} IS NULL THEN NULL WHEN {scale} = 0 THEN 0D "
        f"ELSE try_divide({value} - {centre}, {scale}) END"
    )


def correlation(x: str, y: str) -> str:
    """Build a Pearson correlation aggregate over non-null pairs; null unless both inputs vary."""
    coefficient = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return f"IF({has_variation(x)} AND {has_variation(y)}, greatest(-1D, least(1D, {coefficient})), NULL)"
