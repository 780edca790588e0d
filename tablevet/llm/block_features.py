"""Extract linear-chain CRF features from the blocks of an HTML page."""

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate, pairwise

from tablevet.llm.chain_crf import Chain
from tablevet.llm.html_blocks import Block, Box

# Transition types between consecutive blocks.
NUM_TRANSITION_TYPES = 4
_WITHIN_CONTAINER, _ONE_LEVEL, _FURTHER, _ACROSS_CLUTTER = range(NUM_TRANSITION_TYPES)

_SENTENCE_ENDS = tuple('.!?…。"”')
_INNER_TAGS = frozenset("blockquote dl header hgroup li ol p table tbody tr ul".split())


def extract_features(blocks: Sequence[Block], use_cues: bool = True) -> Chain:
    """Extract features for each block from its ancestors' tags and cues, its text and position.

    There are no lexical features, so the model is language-independent. If ``use_cues`` is false,
    landmarks and descriptive class names are ignored.
    """
    containers = [_find_container(block) for block in blocks]
    is_boilerplate = flag_boilerplate(blocks) if use_cues else [False] * len(blocks)
    prose_scores = Counter()
    for block, container, boilerplate in zip(
        blocks, containers, is_boilerplate, strict=True
    ):
        prose_scores[container] += (
            len(block.text) * (1 - block.link_share) * (0.01 if boilerplate else 1)
        )
    densest = max(prose_scores, key=prose_scores.get, default=None)
    total_score = prose_scores.total() or 1
    headline_index = _find_headline(blocks, densest)

    word_count_buckets = [
        min((block.text.count(" ") + 1).bit_length(), 7) for block in blocks
    ]
    block_types = list(map(_classify_block, blocks))

    features = []
    for index, (block, container) in enumerate(zip(blocks, containers, strict=True)):
        box, relative_to_densest = block.box, _get_relative_position(
            index, container, densest
        )
        names = [
            "bias",
            f"tag={box.tag if use_cues else _neutralize_landmark_tag(box.tag)}",
            f"words={word_count_buckets[index]}",
            f"links={round(3 * block.link_share)}",
            f"sentence={block.text.endswith(_SENTENCE_ENDS)}",
            f"prose={int(4.99 * prose_scores[container] / total_score)}",
            f"densest={relative_to_densest}",
            f"fellows={min((container.end - container.first).bit_length(), 5)}",
            f"opening={block_types[container.first]}",
            f"opening_around={block_types[(container.parent or container).first]}",
            *[
                f"in={tag}"
                for tag in box.tags
                if use_cues or _neutralize_landmark_tag(tag) == tag
            ],
        ]
        if headline_index is not None:
            relative_to_headline = _get_relative_position(
                index, container, containers[headline_index]
            )
            names.append(
                f"headline={'itself' if index == headline_index else relative_to_headline}"
            )
            names += [
                f"below_headline={index >= headline_index}",
                f"places={relative_to_densest},{relative_to_headline}",
            ]
        else:
            names.append(f"places={relative_to_densest}")
        if box.tag == "h1" and index != headline_index:
            names.append("other_h1")
        if "©" in block.text:
            names.append("copyright")
        if use_cues:
            names += [f"cue={cue}" for cue in box.cues]
            names += [f"nearest={cue}" for cue in box.nearest]
            names.append(f"clutter={is_boilerplate[index]},{index == headline_index}")
        features.append(names)
    transition_types = [
        _get_transition_type(*boxes) if prev_flag == curr_flag else _ACROSS_CLUTTER
        for boxes, (prev_flag, curr_flag) in zip(
            pairwise(containers), pairwise(is_boilerplate), strict=True
        )
    ]
    return Chain(features, [0, *transition_types][: len(blocks)])


def flag_boilerplate(blocks: Sequence[Block]) -> list[bool]:
    """Return whether each block is inside an element marked as boilerplate.

    A form or an element containing a headline is exempt as a page wrapper only if it holds more
    than half of the page's text.
    """
    char_offsets = [0, *accumulate(len(block.text) for block in blocks)]
    headline_counts = [0, *accumulate(block.box.tag == "h1" for block in blocks)]

    def is_page_wrapper(box: Box) -> bool:
        is_candidate = (
            box.tag == "form" or headline_counts[box.end] > headline_counts[box.first]
        )
        return (
            is_candidate
            and 2 * (char_offsets[box.end] - char_offsets[box.first]) > char_offsets[-1]
        )

    return [
        bool(block.box.clutter) and not is_page_wrapper(block.box.clutter)
        for block in blocks
    ]


def _find_container(block: Block) -> Box:
    """Find the box that groups a block with its siblings, skipping over lists and quotes."""
    box = block.box
    while box.parent and box.end - box.first == 1:
        box = box.parent
    for _ in range(4):
        if box.parent and box.tag in _INNER_TAGS:
            box = box.parent
    return box


def _classify_block(block: Block) -> str:
    """Return the block's type. The type of a container's first block is predictive of the rest."""
    if block.link_share > 0.3:
        return "link"
    if block.box.tag in ("h1", "h2", "h3", "h4"):
        return block.box.tag
    return (
        "prose"
        if block.text.endswith(_SENTENCE_ENDS) or len(block.text) > 80
        else "label"
    )


def _find_headline(blocks: Sequence[Block], densest: Box | None) -> int | None:
    """Return the index of the last ``h1`` at most two blocks past the densest container's start.

    Falls back to the first ``h1``, or ``None`` if the page has none.
    """
    h1_indices = [index for index, block in enumerate(blocks) if block.box.tag == "h1"]
    return max(
        (i for i in h1_indices if i <= densest.first + 2),
        default=min(h1_indices, default=None),
    )


def _get_relative_position(block_index: int, container: Box, box: Box) -> str:
    if container is box:
        return "child"
    if box.holds(block_index):
        return "inside"
    side = "before" if block_index < box.first else "after"
    return f"just_{side}" if box.parent and box.parent.holds(block_index) else side


def _get_transition_type(previous: Box, current: Box) -> int:
    if previous is current:
        return _WITHIN_CONTAINER
    return (
        _ONE_LEVEL
        if previous.parent is current or current.parent is previous
        else _FURTHER
    )


def _neutralize_landmark_tag(tag: str) -> str:
    landmarks = (
        "article",
        "aside",
        "dialog",
        "footer",
        "header",
        "main",
        "menu",
        "nav",
        "section",
    )
    return "div" if tag in landmarks else tag
