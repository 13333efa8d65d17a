"""Count the BPE tokens of every prefix of a string using dynamic programming.

Every prefix of a valid encoding is itself a valid encoding. The encoding of the first ``n`` bytes
therefore ends in the unique token that ends at ``n`` and is compatible with the preceding token:

    count[n] = count[n - length(token)] + 1

An Aho-Corasick automaton lists the tokens that end at each position, longest first, so the running
time is linear in the length of the string.
"""

from itemflow.session import register_module_by_value

register_module_by_value(__name__)

PAIR_CACHE_SIZE = 2**18

_NUM_BYTE_TOKENS = 256


class MergeTable:
    """Merge rules of a byte-level BPE model. Byte tokens are numbered first, then merges by rank."""

    def __init__(self, merges: list):
        vocab = {symbol: byte for byte, symbol in enumerate(_byte_symbols())}
        token_bytes = [bytes([byte]) for byte in range(_NUM_BYTE_TOKENS)]
        self._parts = [(byte, byte) for byte in range(_NUM_BYTE_TOKENS)]
        self._merged: dict[tuple[int, int], int] = {}
        reachable = set(range(_NUM_BYTE_TOKENS))
        for token, merge in enumerate(merges, start=_NUM_BYTE_TOKENS):
            first, second = merge.split(" ") if isinstance(merge, str) else merge
            if first + second in vocab or first not in vocab or second not in vocab:
                raise ValueError(
                    "each token must come from one merge of two earlier tokens"
                )
            left, right = pair = vocab[first], vocab[second]
            # A token is unreachable if an earlier merge crosses the boundary between its two parts.
            if reachable.issuperset(pair) and self._may_follow(left, right):
                reachable.add(token)
            vocab[first + second] = self._merged[pair] = token
            self._parts.append(pair)
            token_bytes.append(token_bytes[left] + token_bytes[right])
        self._lengths = [len(data) for data in token_bytes]
        self._follows: dict[int, bool] = {}
        self._build_automaton({token_bytes[token]: token for token in reachable})

    def prefix_counts(self, data: bytes) -> list[int]:
        """Return the token count of every prefix of ``data``, starting with the empty prefix."""
        edges = self._edges
        longest = self._longest
        lengths = self._lengths
        pair_cache = self._follows
        counts, last_tokens, state = [0], [-1], 0
        for byte in data:
            while (next_state := edges.get(state << 8 | byte)) is None:
                state = self._fallback[state]
            state, token = next_state, longest[next_state]
            while (
                token >= _NUM_BYTE_TOKENS
                and (prev_token := last_tokens[-lengths[token]]) >= 0
            ):
                if (
                    is_compatible := pair_cache.get(
                        pair_key := prev_token << 32 | token
                    )
                ) is None:
                    is_compatible = self._may_follow(prev_token, token)
                    if len(pair_cache) < PAIR_CACHE_SIZE:
                        pair_cache[pair_key] = is_compatible
                if is_compatible:
                    break
                token = self._shorter[token]
            counts.append(counts[-lengths[token]] + 1)
            last_tokens.append(token)
        return counts

    def _may_follow(self, left: int, right: int) -> bool:
        """Return True if no merge crosses the boundary between two tokens.

        Undoes their merges in reverse rank order, checking the pair at the boundary at each step.
        """
        rank_limit = len(self._parts)
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if left < _NUM_BYTE_TOKENS and right < _NUM_BYTE_TOKENS:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                # Add 1 because merges of equal rank are applied left to right.
                rank_limit = right + 1
                right = self._parts[right][0]
        return False

    def _build_automaton(self, vocab: dict[bytes, int]) -> None:
        prefixes = {
            token_bytes[:end]
            for token_bytes in vocab
            for end in range(len(token_bytes) + 1)
        }
        states = {
            prefix: state for state, prefix in enumerate(sorted(prefixes, key=len))
        }
        self._edges: dict[int, int] = {}
        self._fallback, self._longest, self._shorter = [0], [0], [0] * len(self._parts)
        for prefix, state in list(states.items())[1:]:
            suffix_link = next(
                states[prefix[i:]]
                for i in range(1, len(prefix) + 1)
                if prefix[i:] in states
            )
            self._edges[states[prefix[:-1]] << 8 | prefix[-1]] = state
            self._fallback.append(suffix_link)
            self._longest.append(vocab.get(prefix, self._longest[suffix_link]))
            if prefix in vocab:
                self._shorter[vocab[prefix]] = self._longest[suffix_link]


def _byte_symbols() -> list[str]:
    """Return the character that represents each byte in a byte-level vocabulary."""
    substitutes = map(chr, range(_NUM_BYTE_TOKENS, 2 * _NUM_BYTE_TOKENS))
    characters = map(chr, range(_NUM_BYTE_TOKENS))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in characters
    ]
