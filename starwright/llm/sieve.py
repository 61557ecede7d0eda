"""Re-export the library's shared Bloom filter for the corpus operators."""

from starwright.operators.sieve import may_be_among

__all__ = ["may_be_among"]
