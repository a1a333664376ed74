"""PNG and JPEG checks on files built in the test, valid and broken."""

import struct
import time
import zlib

import numpy as np
import pytest

from docsentinel.operators.codecs import ImageError, decode_png, decode_rgb, jpeg_size, probe_image


def _chunk(kind: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)


def _paeth(a, b, c):
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    return a if pa <= pb and pa <= pc else (b if pb <= pc else c)


def _filter_row(kind, row, prev, bpp):
    out = []
    for i, x in enumerate(row):
        a = row[i - bpp] if i >= bpp else 0
        b = prev[i]
        c = prev[i - bpp] if i >= bpp else 0
        pred = [0, a, b, (a + b) // 2, _paeth(a, b, c)][kind]
        out.append((x - pred) % 256)
    return bytes([kind] + out)


def make_png(pixels: np.ndarray, color_type: int, filters=(0,), palette=None, depth=8) -> bytes:
    h, w = pixels.shape[:2]
    flat = pixels.reshape(h, -1).astype(np.int64)
    if depth == 16:
        flat = np.stack([flat >> 8, flat & 0xFF], axis=-1).reshape(h, -1)
    bpp = max(1, (pixels.shape[2] if pixels.ndim == 3 else 1) * depth // 8)
    raw = b""
    prev = [0] * flat.shape[1]
    for y in range(h):
        row = [int(v) for v in flat[y]]
        raw += _filter_row(filters[y % len(filters)], row, prev, bpp)
        prev = row
    png = b"\x89PNG\r\n\x1a\n" + _chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, depth, color_type, 0, 0, 0))
    if palette is not None:
        png += _chunk(b"PLTE", palette.astype(np.uint8).tobytes())
    return png + _chunk(b"IDAT", zlib.compress(raw)) + _chunk(b"IEND", b"")


RNG = np.random.default_rng(7)


@pytest.mark.parametrize("filters", [(0,), (1,), (2,), (3,), (4,), (0, 1, 2, 3, 4)])
def test_rgb_png_every_filter(filters):
    img = RNG.integers(0, 256, (9, 11, 3), dtype=np.uint8)
    h, w, rgb = decode_png(make_png(img, 2, filters))
    assert (h, w) == (9, 11)
    assert np.array_equal(rgb, img)


def test_grey_rgba_palette_and_16_bit():
    grey = RNG.integers(0, 256, (5, 7, 1), dtype=np.uint8)
    assert np.array_equal(decode_rgb(make_png(grey, 0, (4,))), np.repeat(grey, 3, axis=2))
    rgba = RNG.integers(0, 256, (5, 7, 4), dtype=np.uint8)
    assert np.array_equal(decode_rgb(make_png(rgba, 6, (3,))), rgba[..., :3])
    pal = RNG.integers(0, 256, (4, 3))
    idx = RNG.integers(0, 4, (5, 7, 1), dtype=np.uint8)
    assert np.array_equal(decode_rgb(make_png(idx, 3, (1,), palette=pal)), pal[idx[..., 0]])
    deep = RNG.integers(0, 65536, (3, 4, 3), dtype=np.uint16)
    assert np.array_equal(decode_rgb(make_png(deep, 2, (2,), depth=16)), (deep >> 8).astype(np.uint8))


def test_broken_pngs_are_rejected():
    # Truncated and corrupted files made up for the test.
    good = make_png(RNG.integers(0, 256, (6, 6, 3), dtype=np.uint8), 2)
    assert probe_image(good) == (6, 6)
    for broken in [good[:40], good[:-12], good[:-30] + good[-12:], good[:20] + b"x" + good[21:]]:
        with pytest.raises(ImageError):
            probe_image(broken)
    zero = b"\x89PNG\r\n\x1a\n" + _chunk(b"IHDR", struct.pack(">IIBBBBB", 0, 3, 8, 2, 0, 0, 0))
    with pytest.raises(ImageError):
        probe_image(zero + _chunk(b"IDAT", zlib.compress(b"")) + _chunk(b"IEND", b""))
    with pytest.raises(ImageError):
        probe_image(b"GIF89a" + bytes(100))


@pytest.mark.parametrize("kind", [3, 4])
def test_large_images_with_left_and_up_filters_are_fast(kind):
    # Random filtered bytes are a valid image, whatever it shows.
    lines = RNG.integers(0, 256, (630, 3001), dtype=np.uint8)
    lines[:, 0] = kind
    png = (b"\x89PNG\r\n\x1a\n" + _chunk(b"IHDR", struct.pack(">IIBBBBB", 1000, 630, 8, 2, 0, 0, 0))
           + _chunk(b"IDAT", zlib.compress(lines.tobytes(), 0)) + _chunk(b"IEND", b""))
    start = time.process_time()
    assert probe_image(png) == (630, 1000)
    checked = time.process_time()
    decode_png(png)
    assert checked - start < 0.05 and time.process_time() - checked < 1


def test_streams_of_the_wrong_size_and_empty_palettes_are_rejected():
    # Corrupted files made up for the test.
    def png(size, data, color_type=2, more=b""):
        return (b"\x89PNG\r\n\x1a\n" + _chunk(b"IHDR", struct.pack(">IIBBBBB", *size, 8, color_type, 0, 0, 0)) + more
                + _chunk(b"IDAT", zlib.compress(data)) + _chunk(b"IEND", b""))

    assert probe_image(png((2, 2), bytes(14))) == (2, 2)
    for broken in [png((2, 2), bytes(200_000_000)), png((2, 2), bytes(13)), png((60_000, 60_000), bytes(14)),
                   png((2, 2), bytes(6), 3, _chunk(b"PLTE", b"")), png((2, 2), b"\x05" * 14)]:
        with pytest.raises(ImageError):
            decode_rgb(broken)


def _jpeg(height=10, width=12, scan=b"\x12\xff\x00\x34\xff\xd0\x56") -> bytes:
    sof = b"\xff\xc0" + struct.pack(">HBHHB", 11, 8, height, width, 1) + b"\x01\x11\x00"
    sos = b"\xff\xda" + struct.pack(">HB", 8, 1) + b"\x01\x00\x00\x3f\x00"
    return b"\xff\xd8" + b"\xff\xe0" + struct.pack(">H", 4) + b"JF" + sof + sos + scan + b"\xff\xd9"


def test_jpeg_structure():
    assert jpeg_size(_jpeg()) == (10, 12)
    assert probe_image(_jpeg(3, 4)) == (3, 4)
    with pytest.raises(ImageError):
        jpeg_size(_jpeg()[:-2])
    with pytest.raises(ImageError):
        jpeg_size(_jpeg(0, 12))
