"""Front-code sorted runs of strings and merge them with an LCP loser tree (Bingmann, Eberle and Sanders, 2017).

An entry is (lcp, string, payload), where lcp is the length of the longest common prefix (LCP) with the previous string.
"""

import struct
from collections.abc import Iterable, Iterator, Sequence

import zstandard

Entry = tuple[int, bytes, bytes]

# Per-entry lengths: common prefix, remaining suffix and payload.
_LENGTHS_FORMAT = "<HHH"
MAX_STRING_BYTES = 2**16 - 1

_HEADER_BYTES = 4
_EXHAUSTED_SENTINEL = (-1, b"", b"")


def common_prefix_length(left: bytes, right: bytes, offset: int = 0) -> int:
    """Return the common prefix length, skipping the first ``offset`` bytes, which must already be known to match."""
    end = min(len(left), len(right))
    while offset < end:
        chunk_end = min(4 * offset + 16, end)
        diff_bits = int.from_bytes(left[offset:chunk_end]) ^ int.from_bytes(
            right[offset:chunk_end]
        )
        if diff_bits:
            return chunk_end - (diff_bits.bit_length() + 7) // 8
        offset = chunk_end
    return end


def encode_run(records: Iterable[tuple[bytes, bytes]]) -> bytes:
    """Sort and compress (string, payload) pairs, omitting the prefix each string shares with the previous one."""
    lengths, contents, previous = [], [], b""
    for string, payload in sorted(records):
        lcp = common_prefix_length(previous, string)
        lengths.append(
            struct.pack(_LENGTHS_FORMAT, lcp, len(string) - lcp, len(payload))
        )
        contents += string[lcp:], payload
        previous = string
    length_table = b"".join(lengths)
    return zstandard.compress(
        b"".join([len(length_table).to_bytes(_HEADER_BYTES), length_table, *contents])
    )


def decode_run(run: bytes) -> Iterator[Entry]:
    content, string = zstandard.decompress(run), b""
    offset = _HEADER_BYTES + int.from_bytes(content[:_HEADER_BYTES])
    for lcp, suffix_size, payload_size in struct.iter_unpack(
        _LENGTHS_FORMAT, content[_HEADER_BYTES:offset]
    ):
        payload_start = offset + suffix_size
        string = string[:lcp] + content[offset:payload_start]
        offset = payload_start + payload_size
        yield lcp, string, content[payload_start:offset]


def merge_runs(runs: Sequence[Iterator[Entry]]) -> Iterator[Entry]:
    """Yield the entries of all runs in sorted order, each with its LCP with the previous merged entry.

    Each node stores the loser of its comparison and that loser's LCP with the winner. When a leaf-to-root path is
    replayed, both LCPs are therefore relative to the last string emitted. If they differ, the entry with the longer
    LCP wins without comparing any bytes; otherwise the comparison starts after the common prefix.
    """
    heads = [next(run, _EXHAUSTED_SENTINEL) for run in runs]
    losers: list[int | None] = [None] * len(runs)
    loser_lcps = [0] * len(runs)

    def replay_path(candidate: int) -> tuple[int, int]:
        node = (candidate + len(runs)) >> 1
        lcp = heads[candidate][0]
        while node:
            opponent = losers[node]
            opponent_lcp = loser_lcps[node]
            if opponent is None:
                losers[node], loser_lcps[node] = candidate, lcp
                break
            if opponent_lcp > lcp:
                losers[node], loser_lcps[node], candidate, lcp = (
                    candidate,
                    lcp,
                    opponent,
                    opponent_lcp,
                )
            elif opponent_lcp == lcp >= 0:
                candidate_key = heads[candidate][1]
                opponent_key = heads[opponent][1]
                loser_lcps[node] = pair_lcp = common_prefix_length(
                    candidate_key, opponent_key, lcp
                )
                if (
                    opponent_key[pair_lcp : pair_lcp + 1]
                    < candidate_key[pair_lcp : pair_lcp + 1]
                ):
                    losers[node], candidate = candidate, opponent
            node >>= 1
        return candidate, lcp

    winner, lcp = 0, -1
    for run_index in range(len(runs)):
        winner, lcp = replay_path(run_index)
    while lcp >= 0:
        _, string, payload = heads[winner]
        yield lcp, string, payload
        heads[winner] = next(runs[winner], _EXHAUSTED_SENTINEL)
        winner, lcp = replay_path(winner)
