"""Batch byte-pair encoding of words in a single traversal of their prefix trie.

A token sequence is a valid BPE encoding if and only if every adjacent pair in it is. The encoding
of a prefix is therefore that of a shorter prefix plus one final token: the only token that ends
at that position and can follow the shorter prefix's last token. The traversal tracks the last
token at each depth, so a prefix shared by many words is encoded only once.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence

# Added to the code point of a word's last symbol to distinguish it from the same symbol mid-word.
# Byte-level alphabets lie below this offset, so no marked word is a prefix of another.
_END_OF_WORD_OFFSET = 0x400


def mark_end_of_word(word: str) -> str:
    """Return the word with its last symbol shifted into the end-of-word range."""
    return word[:-1] + chr(ord(word[-1]) + _END_OF_WORD_OFFSET)


class PrefixEncoder:
    """Trie-based BPE encoder. Token ids must cover base symbols first, then follow merge order."""

    def __init__(
        self, vocab: Mapping[str, int], merges: Sequence[Sequence[str]], eow_suffix: str
    ):
        self._merged = {(vocab[a], vocab[b]): vocab[a + b] for a, b in merges}
        self._parts = {token: pair for pair, token in self._merged.items()}
        self._first_merged = len(vocab) - len(merges)
        if list(self._parts) != list(range(self._first_merged, len(vocab))) or any(
            max(pair) >= token for token, pair in self._parts.items()
        ):
            raise ValueError(
                "the ids of the vocabulary must follow the order of its merges"
            )

        reachable = set(range(self._first_merged))
        for token, (left, right) in self._parts.items():
            if {left, right} <= reachable and self._may_follow(
                left, right, before=token
            ):
                reachable.add(token)
        marked_vocab = {
            (
                mark_end_of_word(text.removesuffix(eow_suffix))
                if text.endswith(eow_suffix)
                else text
            ): token
            for text, token in vocab.items()
            if token in reachable
        }
        self._length = [0] * len(vocab)
        for text, token in marked_vocab.items():
            self._length[token] = len(text)
        # Map each token prefix to the tokens that are suffixes of it, longest first.
        self._endings = {
            prefix: tuple(
                marked_vocab[prefix[i:]]
                for i in range(len(prefix))
                if prefix[i:] in marked_vocab
            )
            for prefix in {
                text[:end] for text in marked_vocab for end in range(len(text) + 1)
            }
        }

    def encode(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Yield ``(word, ids)`` in no particular order. Words must be distinct and non-empty."""
        suffix_tokens = self._endings
        lengths = self._length
        may_follow = self._may_follow
        vocab_size = len(lengths)
        last_tokens = [None]
        stack = [(0, "", edge) for edge in _build_trie(words).values()]
        while stack:
            depth, suffix, (label, child) = stack.pop()
            del last_tokens[depth + 1 :]
            for symbol in label:
                depth += 1
                suffix += symbol
                while suffix not in suffix_tokens:
                    suffix = suffix[1:]
                # Exactly one candidate is valid, so the last one, a single symbol, needs no check.
                for token in suffix_tokens[suffix]:
                    length = lengths[token]
                    if (
                        length == 1
                        or length == depth
                        or may_follow(last_tokens[depth - length], token, vocab_size)
                    ):
                        break
                last_tokens.append(token)
            if isinstance(child, dict):
                stack += [(depth, suffix, edge) for edge in child.values()]
                continue
            ids = []
            while depth:
                ids.append(last_tokens[depth])
                depth -= lengths[last_tokens[depth]]
            yield child, ids[::-1]

    def _may_follow(self, left: int, right: int, before: int) -> bool:
        """Return whether no merge earlier than ``before`` crosses the boundary between the tokens.

        Undoes the tokens' own merges in reverse order to check every pair formed at the boundary.
        """
        pair_to_token = self._merged
        token_to_pair = self._parts
        first_merged_id = self._first_merged
        while pair_to_token.get((left, right), before) >= before:
            if left > right:
                if left < first_merged_id:
                    return True
                before, left = left, token_to_pair[left][1]
            else:
                if right < first_merged_id:
                    return True
                before, right = right + 1, token_to_pair[right][0]
        return False


def _build_trie(words: Iterable[str]) -> dict:
    """Build a radix trie. Nodes map a symbol to a ``(label, child)`` edge, and leaves are words."""
    root = {}
    for word in words:
        node, suffix = root, mark_end_of_word(word)
        while edge := node.get(suffix[0]):
            label, child = edge
            if not suffix.startswith(label):
                prefix_len = 1
                while label[prefix_len] == suffix[prefix_len]:
                    prefix_len += 1
                label, child = label[:prefix_len], {
                    label[prefix_len]: (label[prefix_len:], child)
                }
                node[suffix[0]] = label, child
            node, suffix = child, suffix[len(label) :]
        node[suffix[0]] = suffix, word
    return root
