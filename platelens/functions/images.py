"""Pixels and colour features of photo files.

The features describe a photo by which colours lie in its middle and how often they
change from pixel to pixel. They hardly depend on brightness, on the size of the dish or on
where it stands.
"""

from __future__ import annotations

import struct

import numpy as np
import pandas as pd

# Photos are sampled down to this many pixels a side; the outer ones are mostly background.
SIDE = 24
MARGIN = 4


def bitmap_pixels(content: bytes | None) -> np.ndarray | None:
    """The pixels of an uncompressed 24-bit BMP file as (row, column, red-green-blue), or ``None``.

    Anything else is ``None``, and so is a file that was cut short.
    """
    if content is None or len(content) < 54 or content[:2] != b"BM":
        return None
    start, _, width, height, _, bits, compression = struct.unpack_from("<IIiiHHI", content, 10)
    line = (3 * width + 3) // 4 * 4  # rows are padded to four bytes
    if bits != 24 or compression or width <= 0 or not height or start < 54 or len(content) < start + line * abs(height):
        return None
    rows = np.frombuffer(content, np.uint8, line * abs(height), start).reshape(abs(height), line)
    pixels = rows[:, :3 * width].reshape(abs(height), width, 3)[..., ::-1]
    return pixels[::-1] if height > 0 else pixels  # stored from the bottom, unless the height is negative


def _shares(values: np.ndarray, low: float, high: float, n: int) -> np.ndarray:
    return np.clip(((values - low) / (high - low) * n).astype(int), 0, n - 1)


def colour_features(pixels: np.ndarray) -> np.ndarray:
    """48 numbers: the shares of 36 hues, and of six strengths of change, across and down."""
    at = [np.arange(SIDE) * n // SIDE for n in pixels.shape[:2]]
    small = pixels[np.ix_(*at)].astype(float) / 255
    light = small.sum(axis=-1) + 1e-3
    hue = 6 * _shares(small[..., 0] / light, 0.15, 0.75, 6) + _shares(small[..., 1] / light, 0.15, 0.55, 6)
    across = np.abs(np.diff(small, axis=1)).sum(axis=-1) / light[:, :-1]
    down = np.abs(np.diff(small, axis=0)).sum(axis=-1) / light[:-1]
    middle = slice(MARGIN, SIDE - MARGIN)
    counts = [np.bincount(v[middle, middle].ravel(), minlength=n) / (SIDE - 2 * MARGIN) ** 2
              for v, n in ((hue, 36), (_shares(across, 0, 1, 6), 6), (_shares(down, 0, 1, 6), 6))]
    return np.sqrt(np.concatenate(counts))


def photo_features(contents: pd.Series) -> pd.Series:
    """The features of each photo, ``None`` where the file can't be read."""
    pixels = (bitmap_pixels(None if c is None else bytes(c)) for c in contents)
    return pd.Series([None if p is None else colour_features(p) for p in pixels], dtype=object, index=contents.index)
