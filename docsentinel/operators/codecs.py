"""Per-image decoding helpers used inside Arrow batches on executors.

The structure of every file is checked here; that also gives its size.  Pixels
come from Pillow when it is installed.  Without it, PNG files are decoded with
zlib and NumPy (every colour type, bit depths 1 to 16, Adam7 interlacing), and
the pixels of JPEG files are unavailable.

A file is valid only when it is complete: every chunk present with a
correct CRC, a finished compressed stream holding every scanline, and the
end marker.  Truncated uploads therefore fail here rather than decode as
partial images.
"""

from __future__ import annotations

import io
import struct
import zlib

import numpy as np

try:
    from PIL import Image as _PIL
except ImportError:
    _PIL = None

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
JPEG_SOI = b"\xff\xd8"

# Samples per pixel of each PNG colour type, and the bit depths it allows.
PNG_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
PNG_DEPTHS = {0: (1, 2, 4, 8, 16), 2: (8, 16), 3: (1, 2, 4, 8), 4: (8, 16), 6: (8, 16)}

# Adam7 passes: (x start, y start, x step, y step).
ADAM7 = ((0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2))

# JPEG start-of-frame markers (baseline, extended, progressive, lossless, ...).
JPEG_SOF = {0xC0, 0xC1, 0xC2, 0xC3, 0xC5, 0xC6, 0xC7, 0xC9, 0xCA, 0xCB, 0xCD, 0xCE, 0xCF}


# Largest image that is decoded; a small file can claim any size.
MAX_PIXELS = 100_000_000


class ImageError(ValueError):
    """The bytes are not a complete, valid image file."""


class UnsupportedImage(ValueError):
    """A valid image whose pixels cannot be decoded without an optional library."""


def _chunks(data: bytes):
    pos = len(PNG_SIGNATURE)
    while True:
        if pos + 12 > len(data):
            raise ImageError("PNG ends inside a chunk header")
        length, ctype = struct.unpack(">I4s", data[pos:pos + 8])
        end = pos + 8 + length
        if end + 4 > len(data):
            raise ImageError("PNG ends inside a chunk")
        body = data[pos + 8:end]
        (crc,) = struct.unpack(">I", data[end:end + 4])
        if zlib.crc32(ctype + body) & 0xFFFFFFFF != crc:
            raise ImageError("PNG chunk CRC mismatch")
        yield ctype, body
        if ctype == b"IEND":
            return
        pos = end + 4


def _unfilter(lines: np.ndarray, bpp: int) -> np.ndarray:
    """Undo PNG scanline filters of one image or pass.

    ``lines`` has one row per scanline, its first byte the filter type.  Filters
    that depend on the pixel to the left and on the line above are undone one
    anti-diagonal at a time, since its pixels do not depend on each other.
    """
    kinds, data = lines[:, 0], lines[:, 1:]
    height, row_bytes = data.shape
    if not (kinds > 2).any():
        out = np.zeros_like(data)
        above = np.zeros(row_bytes, np.uint8)
        for y in range(height):
            if kinds[y] == 1:
                above = np.cumsum(data[y].reshape(-1, bpp), axis=0, dtype=np.uint8).ravel()
            else:
                above = data[y] + above if kinds[y] == 2 else data[y]
            out[y] = above
        return out
    width = row_bytes // bpp
    data = data.reshape(height, width, bpp)
    out = np.zeros((height + 1, width + 1, bpp), np.int16)  # a line above and a pixel to the left, both zero
    for diagonal in range(height + width - 1):
        y = np.arange(max(0, diagonal - width + 1), min(height, diagonal + 1))
        x = diagonal - y
        left, up, corner = out[y + 1, x], out[y, x + 1], out[y, x]
        to_left, to_up, to_corner = np.abs(up - corner), np.abs(left - corner), np.abs(left + up - 2 * corner)
        nearest = np.where((to_left <= to_up) & (to_left <= to_corner), left, np.where(to_up <= to_corner, up, corner))
        predicted = np.choose(kinds[y, None], [np.int16(0), left, up, (left + up) >> 1, nearest])
        out[y + 1, x + 1] = (data[y, x] + predicted) & 0xFF
    return out[1:, 1:].astype(np.uint8).reshape(height, row_bytes)


def _samples(rows: np.ndarray, width: int, channels: int, depth: int) -> np.ndarray:
    """Filtered-out scanlines to an (h, w, channels) array of integer samples."""
    h = rows.shape[0]
    if depth == 8:
        return rows[:, :width * channels].reshape(h, width, channels)
    if depth == 16:
        return rows[:, :width * channels * 2].view(">u2").reshape(h, width, channels).astype(np.uint16)
    bits = np.unpackbits(rows, axis=1)[:, :width * channels * depth]
    weights = (1 << np.arange(depth - 1, -1, -1)).astype(np.uint8)
    vals = (bits.reshape(h, width * channels, depth) * weights).sum(-1).astype(np.uint8)
    return vals.reshape(h, width, channels)


def _inflate(data: bytes, size: int) -> np.ndarray:
    """The ``size`` bytes of a complete stream, without inflating more than that."""
    inflater = zlib.decompressobj()
    try:
        raw = inflater.decompress(data, size + 1)
        if len(raw) <= size and not inflater.eof:
            raw += inflater.decompress(inflater.unconsumed_tail, size + 1 - len(raw))
    except zlib.error as err:
        raise ImageError(f"PNG data is corrupt: {err}") from err
    if len(raw) != size or not inflater.eof:
        raise ImageError("PNG data does not match the size of the image")
    return np.frombuffer(raw, np.uint8)


def decode_png(data: bytes, pixels: bool = True) -> tuple[int, int, np.ndarray | None]:
    """``(height, width, rgb)`` of a complete PNG file; ``rgb`` is (h, w, 3) uint8."""
    if not data.startswith(PNG_SIGNATURE):
        raise ImageError("not a PNG file")
    header = None
    palette = None
    idat = []
    seen_end = False
    for ctype, body in _chunks(data):
        if header is None:
            if ctype != b"IHDR" or len(body) != 13:
                raise ImageError("PNG does not start with IHDR")
            header = struct.unpack(">IIBBBBB", body)
        elif ctype == b"PLTE":
            if not body or len(body) % 3:
                raise ImageError("PNG palette is invalid")
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif ctype == b"IDAT":
            idat.append(body)
        elif ctype == b"IEND":
            seen_end = True
    if not seen_end:
        raise ImageError("PNG has no end chunk")
    width, height, depth, ctype_, comp, filt, interlace = header
    if width == 0 or height == 0:
        raise ImageError("PNG has zero size")
    if ctype_ not in PNG_CHANNELS or depth not in PNG_DEPTHS[ctype_] or comp or filt or interlace > 1:
        raise ImageError("PNG header is invalid")
    if ctype_ == 3 and palette is None:
        raise ImageError("palette PNG without palette")
    if not idat:
        raise ImageError("PNG has no image data")
    if width * height > MAX_PIXELS:
        raise ImageError("PNG is too large")
    channels = PNG_CHANNELS[ctype_]
    bits_pp = channels * depth
    geometry = []
    need = 0
    for x0, y0, dx, dy in ADAM7 if interlace else ((0, 0, 1, 1),):
        pw, ph = -(-(width - x0) // dx), -(-(height - y0) // dy)
        if pw > 0 and ph > 0:
            row_bytes = -(-(pw * bits_pp) // 8)
            geometry.append((x0, y0, dx, dy, pw, ph, row_bytes))
            need += ph * (1 + row_bytes)
    raw = _inflate(b"".join(idat), need)
    image = np.zeros((height, width, channels), np.uint16 if depth == 16 else np.uint8) if pixels else None
    offset = 0
    for x0, y0, dx, dy, pw, ph, row_bytes in geometry:
        lines = raw[offset:offset + ph * (1 + row_bytes)].reshape(ph, 1 + row_bytes)
        offset += lines.size
        if lines[:, 0].max() > 4:
            raise ImageError("PNG filter type out of range")
        if pixels:
            image[y0::dy, x0::dx] = _samples(_unfilter(lines, max(1, bits_pp // 8)), pw, channels, depth)
    if not pixels:
        return height, width, None
    return height, width, _to_rgb(image, ctype_, depth, palette)


def _to_rgb(image: np.ndarray, color_type: int, depth: int, palette) -> np.ndarray:
    if depth == 16:
        image = (image >> 8).astype(np.uint8)
    elif depth < 8 and color_type == 0:
        image = (image.astype(np.uint16) * 255 // ((1 << depth) - 1)).astype(np.uint8)
    if color_type == 3:
        idx = np.minimum(image[..., 0], len(palette) - 1)
        return palette[idx]
    if color_type in (0, 4):
        return np.repeat(image[..., :1], 3, axis=2)
    return np.ascontiguousarray(image[..., :3])


def jpeg_size(data: bytes) -> tuple[int, int]:
    """``(height, width)`` of a JPEG whose marker structure is complete up to EOI."""
    if not data.startswith(JPEG_SOI):
        raise ImageError("not a JPEG file")
    i, n = 2, len(data)
    size = None
    scanned = False
    while True:
        if i >= n or data[i] != 0xFF:
            raise ImageError("JPEG marker expected")
        while i < n and data[i] == 0xFF:
            i += 1
        if i >= n:
            raise ImageError("JPEG ends inside a marker")
        marker = data[i]
        i += 1
        if marker == 0xD9:
            break
        if marker == 0x01 or 0xD0 <= marker <= 0xD7:
            continue
        if i + 2 > n:
            raise ImageError("JPEG ends inside a segment")
        (length,) = struct.unpack(">H", data[i:i + 2])
        if length < 2 or i + length > n:
            raise ImageError("JPEG segment overruns the file")
        if marker in JPEG_SOF:
            if length < 8:
                raise ImageError("JPEG frame header too short")
            height, width = struct.unpack(">HH", data[i + 3:i + 7])
            size = (height, width)
        i += length
        if marker == 0xDA:
            scanned = True
            while True:
                j = data.find(b"\xff", i)
                if j < 0 or j + 1 >= n:
                    raise ImageError("JPEG ends inside scan data")
                nxt = data[j + 1]
                if nxt == 0x00 or 0xD0 <= nxt <= 0xD7:
                    i = j + 2
                    continue
                i = j
                break
    if size is None or not scanned:
        raise ImageError("JPEG has no frame or scan")
    if size[0] == 0 or size[1] == 0:
        raise ImageError("JPEG has zero size")
    return size


def probe_image(data: bytes) -> tuple[int, int]:
    """``(height, width)`` of a complete PNG or JPEG; raises ImageError otherwise."""
    if data.startswith(PNG_SIGNATURE):
        h, w, _ = decode_png(data, pixels=False)
        return h, w
    if data.startswith(JPEG_SOI):
        return jpeg_size(data)
    raise ImageError("neither PNG nor JPEG")


def decode_rgb(data: bytes) -> np.ndarray:
    """(h, w, 3) uint8 pixels of a complete PNG or JPEG; grey and alpha become RGB.

    Raises ImageError for whatever is wrong with the file.
    """
    probe_image(data)
    try:
        if _PIL is not None:
            with _PIL.open(io.BytesIO(data)) as img:
                return np.asarray(img.convert("RGB"))
        if data.startswith(PNG_SIGNATURE):
            return decode_png(data)[2]
    except ImageError:
        raise
    except Exception as err:
        raise ImageError(f"pixels cannot be decoded: {err}") from err
    raise UnsupportedImage("JPEG pixels need Pillow")
