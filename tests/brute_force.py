"""Row-by-row reference implementations of the stateful alert and window logic."""

from collections.abc import Iterable, Sequence


def brute_force_price_alerts(
    ticks: Iterable[tuple], anchors: Iterable[tuple] = ()
) -> list[tuple]:
    """Return alerts for ticks (base, ts, uuid, price) that are a coin's first or at least 2% from its anchor price."""
    state = {base: (price, alert_no) for base, price, alert_no in anchors}
    alerts = []
    for base, ts, uuid, price in sorted(ticks):
        anchor, alert_no = state.get(base, (None, -1))
        if anchor is None or price >= anchor * 1.02 or price <= anchor * 0.98:
            state[base] = (price, alert_no + 1)
            alerts.append((uuid, base, ts, price, anchor, alert_no + 1))
    return alerts


def brute_force_windows(timestamps: Sequence[int], duration: int) -> list[tuple]:
    """Return (start, end, event count) windows over sorted timestamps. The last window is left open."""
    windows, start, event_count = [], timestamps[0], 0
    for ts in timestamps:
        event_count += 1
        if ts >= start + duration:
            windows.append((start, ts, event_count))
            start, event_count = ts, 0
    return [*windows, (start, None, event_count)]
