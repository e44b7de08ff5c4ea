"""Outlier-resistant tracking of a stream's current event-time day."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from fillscope.functions.times import DAY_MS

# Must exceed one third, the share of all fills that duplicates of a single row may account for.
QUORUM = 0.4
# Fraction of a fill's weight that remains after each subsequent batch.
DECAY_FACTOR = 0.5
# A day is evicted once its weight falls below this fraction of the highest daily weight.
MIN_WEIGHT = 1e-4


class EventClock:
    """Tracks the latest day reached by a ``QUORUM`` fraction of fills, weighted by recency.

    Future-dated fills are ignored and weights decay. Unlike the maximum event time, the clock can
    therefore move back after a burst of bad timestamps. It is never ahead of the latest fill.
    """

    def __init__(self, day_weights: Iterable[Sequence] = ()):
        self.votes = sorted(
            ([day, weight] for day, weight in day_weights), reverse=True
        )

    @property
    def day(self) -> int | None:
        """The current event-time day, or None if no fill has been counted yet."""
        remaining_weight = QUORUM * sum(weight for _, weight in self.votes)
        for day, weight in self.votes:
            if (remaining_weight := remaining_weight - weight) <= 0:
                return day
        return None

    def after(self, fills_by_day: Mapping[int, int], now_ms: int) -> "EventClock":
        """Return the clock updated with a batch. System time may lag the exchange by a day."""
        weights = Counter(
            {day: n for day, n in fills_by_day.items() if day <= now_ms + DAY_MS}
        )
        if not weights:
            return self
        weights.update({day: DECAY_FACTOR * weight for day, weight in self.votes})
        threshold = MIN_WEIGHT * max(weights.values())
        return EventClock(entry for entry in weights.items() if entry[1] >= threshold)
