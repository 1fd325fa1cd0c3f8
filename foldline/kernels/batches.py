"""Batch items by byte size, since images range from thumbnails to full-size photographs."""

from collections.abc import Callable, Iterable, Iterator

BATCH_BYTES = 8 << 20


def batch_by_size[Item](
    items: Iterable[Item], size_of: Callable[[Item], int]
) -> Iterator[list[Item]]:
    """Yield batches of consecutive items, flushing each as soon as it reaches ``BATCH_BYTES``."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_of(item)
        if size >= BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def estimate_row_bytes(values: Iterable) -> int:
    """Estimate the size of a row's values in bytes."""
    return sum(
        len(value) if isinstance(value, str | bytes) else getattr(value, "nbytes", 8)
        for value in values
    )
