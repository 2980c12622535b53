"""Tests for WAV decoding, ID3 tags and frame features on synthetic and corrupted files."""

import math
import tracemalloc
import zlib

import numpy as np
import pytest

from tests import brute_force
from tests.builders import (
    riff_chunk,
    id3v2_tag,
    id3_frame,
    fmt_chunk,
    white_noise,
    make_riff,
    to_syncsafe,
    sine_wave,
    wav,
)
from timbrel.functions.id3 import read_frames, read_metadata
from timbrel.functions.reencoding import Reencoder, resample
from timbrel.functions.retagging import migrate_tags, write_id3v1_tag
from timbrel.functions.signals import FrameAnalyser, Signal, decode
from timbrel.functions.wav import UnreadableAudio, read_pcm

DATA_CHUNK = riff_chunk(b"data", bytes(8))


def resample_to_8000_hz(samples: np.ndarray, rate: int) -> np.ndarray:
    return np.concatenate(list(resample(Signal(samples, rate, 1), 8000)))


@pytest.mark.parametrize("bits", [8, 16, 24, 32])
def test_downmixes_to_mono_at_every_bit_depth(bits):
    signal = decode(wav([[-1, -1], [0.5, -0.25], [0, 0.75]], 11025, bits))
    assert signal.samples.tolist() == [-1, 0.125, 0.375]
    assert (signal.sample_rate, signal.channels) == (11025, 2)


@pytest.mark.parametrize(
    "content, reason",
    [
        (b"", "empty"),
        (b"RIFF", "not_wav"),
        (id3v2_tag(b"") + b"\xff\xfb", "not_wav"),
        (make_riff(DATA_CHUNK), "unsupported"),
        (make_riff(fmt_chunk())[:-1], "unsupported"),
        (make_riff(fmt_chunk(encoding=3), DATA_CHUNK), "unsupported"),
        (make_riff(fmt_chunk(rate=0)), "unsupported"),
        (make_riff(fmt_chunk(channels=0), DATA_CHUNK), "unsupported"),
        (make_riff(fmt_chunk(bits=12), DATA_CHUNK), "unsupported"),
        (make_riff(fmt_chunk()), "truncated"),
        (make_riff(fmt_chunk(), DATA_CHUNK)[:-1], "truncated"),
        (make_riff(fmt_chunk(channels=2), riff_chunk(b"data", bytes(3))), "no_samples"),
    ],
)
def test_decode_reports_first_validation_error(content, reason):
    with pytest.raises(UnreadableAudio, match=reason):
        decode(content)


def test_decode_ignores_non_audio_chunks():
    content = make_riff(
        riff_chunk(b"JUNK", b"odd"),
        DATA_CHUNK,
        fmt_chunk(),
        riff_chunk(b"id3 ", bytes(40)),
    )[:-9]
    assert len(decode(content).samples) == 4


def test_fallback_decoder_handles_only_non_wav_input():
    def fake_decoder(content):
        return np.array([[1.0, 0.0]] * int(content)), 44100

    assert decode(b"3", fake_decoder).samples.tolist() == [0.5] * 3
    reasons = {
        b"0": "no_samples",
        b"x": "decoder_failed",
        make_riff(fmt_chunk()): "truncated",
    }
    for content, reason in reasons.items():
        with pytest.raises(UnreadableAudio, match=reason):
            decode(content, fake_decoder)


@pytest.mark.parametrize("version", [3, 4])
@pytest.mark.parametrize(
    "body, title",
    [
        (b"\x00 Caf\xe9 ", " Café "),
        (b"\x01" + "Ā🎵\0second".encode("utf-16"), "Ā🎵"),
        (b"\x01\xfe\xff" + "big".encode("utf-16-be"), "big"),
        (b"\x02" + "ĀA\0second".encode("utf-16-be"), "ĀA"),
        (b"\x03" + ("é" * 300).encode(), "é" * 300),
        (b"\x00", ""),
        (b"\x03\x00second", ""),
        (b"\x09text", None),
    ],
)
def test_first_text_value_is_read_and_preserved_by_tag_migration(version, body, title):
    tag = id3v2_tag(
        id3_frame(b"PRIV", bytes(200), version) + id3_frame(b"TIT2", body, version),
        version,
    )
    expected = {
        "title": title,
        "artist": None,
        "album": None,
        "genre": None,
        "length": None,
    }
    assert read_metadata(tag + b"sound") == read_metadata(wav([0], tag=tag)) == expected
    migrated_tag = migrate_tags(tag).block
    assert migrated_tag[3] == 3 and read_metadata(migrated_tag) == expected
    assert (b"PRIV", bytes(200)) in read_frames(migrated_tag)


@pytest.mark.parametrize(
    "tag",
    [
        id3v2_tag(
            id3_frame(b"TIT2", b"\x00\xffa").replace(b"\xff", b"\xff\x00"), flags=0x80
        ),
        id3v2_tag(id3_frame(b"TIT2", to_syncsafe(3) + b"\x00\xff\x00a", 4, 0x03), 4),
        id3v2_tag(
            (6).to_bytes(4) + bytes(6) + id3_frame(b"TIT2", b"\x00\xffa"), flags=0x40
        ),
        id3v2_tag(
            to_syncsafe(6) + b"\x01\x00" + id3_frame(b"TIT2", b"\x00\xffa", 4), 4, 0x40
        ),
        id3v2_tag(
            id3_frame(
                b"TIT2", (3).to_bytes(4) + zlib.compress(b"\x00\xffa"), flags=0x80
            )
        ),
    ],
    ids=[
        "unsynchronised",
        "unsynchronised frame",
        "extended 2.3",
        "extended 2.4",
        "compressed",
    ],
)
def test_parses_tags_with_optional_id3_features(tag):
    assert read_metadata(tag)["title"] == "ÿa"


def test_corrupt_tag_returns_none_and_empty_tag_returns_null_fields():
    valid_tag = id3v2_tag(id3_frame(b"TIT2", b"\x00x"))
    for tag in (
        b"",
        valid_tag[:-1],
        id3v2_tag(b"", version=2),
        valid_tag[:9] + b"\x80" + valid_tag[10:],
    ):
        assert read_metadata(tag) is None and read_metadata(wav([0], tag=tag)) is None
    assert set(read_metadata(id3v2_tag(bytes(20))).values()) == {None}


def test_id3v1_tag_has_fixed_size():
    trailer = write_id3v1_tag(
        [(b"TIT2", b"\x00" + b"t" * 50), (b"TALB", b"\x03" + "é🎵".encode())]
    )
    assert (
        len(trailer) == 128
        and trailer[:65] == b"TAG" + b"t" * 30 + bytes(30) + b"\xe9?"
    )


@pytest.mark.parametrize("n_samples", [1, 511, 512, 2049, 40_000])
@pytest.mark.parametrize("rate", [1500, 44100])
def test_frame_features_match_reference(n_samples, rate):
    samples = white_noise(1, 80)[:n_samples] * np.linspace(1, 1e-7, n_samples) ** 4
    actual = FrameAnalyser().analyse(Signal(samples, rate, 1))
    for name, expected in brute_force.frame_features(samples, rate).items():
        np.testing.assert_allclose(actual[name], expected, atol=1e-8)


def test_frame_features_for_silence_and_pure_tone():
    silence_features = FrameAnalyser().analyse(Signal(np.zeros(3000), 22050, 1))
    np.testing.assert_allclose(
        silence_features["mfcc"], [[-100 * math.sqrt(128)] + [0] * 19] * 6, atol=1e-9
    )
    assert not silence_features["centroid"].any() and not silence_features["zcr"].any()
    tone_features = FrameAnalyser().analyse(
        Signal(sine_wave(689.0625, 22050, 9000), 22050, 1)
    )
    np.testing.assert_allclose(tone_features["centroid"][2:-3], 689.0625)


@pytest.mark.parametrize("rate", [4000, 8000, 11025, 44100, 47_999, 191_999])
def test_resampling_preserves_pitch_and_amplitude_without_aliasing(rate):
    samples = sine_wave(440, rate, rate + 3) + (
        sine_wave(5000, rate, rate + 3) if rate > 10_000 else 0
    )
    result = resample_to_8000_hz(samples, rate)
    assert len(result) == math.ceil(len(samples) * 8000 / rate)
    np.testing.assert_allclose(
        result[200:-200], sine_wave(440, 8000, len(result))[200:-200], atol=2e-3
    )


def test_resampling_long_signal_has_no_block_boundary_artifacts():
    result = resample_to_8000_hz(sine_wave(3100, 44100, 900_000), 44100)
    np.testing.assert_allclose(
        result[200:-200], sine_wave(3100, 8000, len(result))[200:-200], atol=4e-3
    )


def test_resampling_extreme_sample_rate_does_not_exhaust_memory():
    assert len(resample_to_8000_hz(white_noise(1), 2**31 - 1)) == 1


def test_extreme_upsampling_keeps_peak_memory_near_output_size():
    tracemalloc.start()
    encoded = Reencoder().reencode(wav(np.full(34_000, 0.5), rate=1, bits=8))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    pcm = read_pcm(encoded.file_bytes)
    assert encoded.samples_out == pcm.n_samples == 34_000 * 8000 > 2**28
    assert pcm.data[200_000_000] == 192 and peak_bytes < 1.25 * len(encoded.file_bytes)
