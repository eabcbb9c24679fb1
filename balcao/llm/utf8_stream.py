"""Incremental UTF-8 decoding for token streams, where a token may end in the middle of a character."""

# A state holds the valid range for each remaining byte of the current character (RFC 3629).
DecoderState = tuple[range, ...]

_CONTINUATION_BYTES = range(0x80, 0xC0)
_SECOND_BYTE_RANGES = {
    0xE0: range(0xA0, 0xC0),
    0xED: range(0x80, 0xA0),
    0xF0: range(0x90, 0xC0),
    0xF4: range(0x80, 0x90),
}
_STATE_BY_LEAD_BYTE: dict[int, DecoderState] = {
    lead: (
        _SECOND_BYTE_RANGES.get(lead, _CONTINUATION_BYTES),
        *[_CONTINUATION_BYTES] * ((lead >= 0xE0) + (lead >= 0xF0)),
    )
    for lead in range(0xC2, 0xF5)
}
_MAX_PENDING_BYTES = 3


class Utf8StreamDecoder:
    """An incremental decoder that never splits a character. Each malformed sequence is replaced with one U+FFFD."""

    def __init__(self):
        self._held = b""

    def feed(self, chunk: bytes) -> str:
        """Decode a chunk and return the characters it completes.

        UTF-8 is self-synchronising, so the state machine needs only the last three bytes to decide what to buffer.
        """
        data = self._held + chunk
        state: DecoderState = ()
        pending_count = 0
        for byte in data[-_MAX_PENDING_BYTES:]:
            if state and byte in state[0]:
                state = state[1:]
                pending_count = pending_count + 1
            else:
                state = _STATE_BY_LEAD_BYTE.get(byte, ())
                pending_count = 1
        complete_length = len(data) - pending_count if state else len(data)
        self._held = data[complete_length:]
        return data[:complete_length].decode(errors="replace")

    def finish(self) -> str:
        """End the stream and reset the decoder for reuse. Return U+FFFD if the last character is incomplete."""
        pending, self._held = self._held, b""
        return "\N{REPLACEMENT CHARACTER}" if pending else ""
