"""Deterministic random numbers derived by hashing a seed and a row's key.

Unlike ``rand()``, these values do not depend on partitioning or change when a task is retried.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
_BITS = 44


@dataclass(frozen=True)
class RandomDraws:
    """Deterministic random draws for rows identified by ``keys``. Draws with different salts are independent."""

    seed: int
    keys: tuple[Column | str, ...]

    def within(self, key: Column) -> RandomDraws:
        """Return a generator with an additional key, e.g. to draw a value per array element."""
        return RandomDraws(self.seed, (*self.keys, key))

    def ticket(self, salt: str) -> Column:
        """Return a pseudorandom 64-bit hash; sorting by it puts the rows in random order."""
        return F.xxhash64(F.lit(f"{self.seed}:{salt}"), *self.keys)

    def index(self, salt: str, size: int) -> Column:
        """Draw a random integer from 0 to ``size - 1``."""
        return F.pmod(self.ticket(salt), F.lit(size))

    def uniform(self, salt: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Draw a uniform value strictly between ``low`` and ``high``."""
        random_bits = F.shiftrightunsigned(self.ticket(salt), 64 - _BITS)
        return (random_bits + 0.5) * ((high - low) / 2**_BITS) + low

    def normal(self, salt: str) -> Column:
        """Draw a standard normal value using the Box-Muller transform; its magnitude is always below 8."""
        radius = F.sqrt(F.log(self.uniform(f"{salt} radius")) * -2.0)
        return radius * F.cos(self.uniform(f"{salt} angle", 0.0, math.tau))
