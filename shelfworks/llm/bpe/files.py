"""Load codecs from tokenizer files in the ``tokenizers`` library format."""

import json
import re
from pathlib import Path

from shelfworks.llm.bpe.codec import Codec
from shelfworks.llm.bpe.folded import CaseFoldingCodec
from shelfworks.llm.bpe.lossless import LosslessCodec


def load_codec(path: str | Path) -> Codec:
    """Build a codec from a tokenizer file, which is read once on the driver.

    Raises ``ValueError`` for unsupported settings, which would silently produce different ids.
    """
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    if _is_plain_bpe(spec):
        for codec_cls in (CaseFoldingCodec, LosslessCodec):
            if codec_cls.follows(spec):
                return codec_cls(spec)
    raise ValueError(
        "Only byte-level BPE is supported: lossless, or lower-casing with word ends"
    )


def _is_plain_bpe(spec: dict) -> bool:
    model = spec["model"]
    unsupported = list(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    )
    for token in spec["added_tokens"]:
        is_visible_ascii = re.fullmatch("[!-~]+", token["content"])
        unsupported += [token["single_word"], token["normalized"], not is_visible_ascii]
    return model.get("type") == "BPE" and not any(unsupported)
