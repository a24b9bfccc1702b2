"""Format conversations as training text with a loss mask, using only built-in Spark functions.

Each turn consists of its role between two markers, its text and an end marker. Roles and texts are escaped by
inserting a backslash after the first character of every control string and after every backslash. This prevents
marker injection, and unescaping restores the original text exactly.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.texts import sanitise_text


def _escape_regex(text: str) -> str:
    return f"\\Q{text}\\E"


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format defined by its turn markers, reserved special tokens, and the roles included in the loss."""

    role_start: str = "<|"
    role_end: str = "|>\n"
    turn_end: str = "</s>\n"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "a control string needs at least two visible characters, and no backslash"
            )
        for marker in (self.role_end, self.turn_end):
            if any(marker.endswith(marker[:size]) for size in range(1, len(marker))):
                raise ValueError(
                    f"{marker!r} ends as it begins, so the end of a text could be taken for its start"
                )

    @property
    def control_strings(self) -> list[str]:
        return [
            control.strip()
            for control in (
                self.role_start,
                self.role_end,
                self.turn_end,
                *self.reserved,
            )
        ]

    def escape(self, text: Column | str) -> Column:
        control_pattern = "|".join([r"\\", *map(_escape_regex, self.control_strings)])
        return F.regexp_replace(
            sanitise_text(text), f"(?s)(?={control_pattern}).", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def format(self, turns: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return one row per conversation, with its ``keys``, ``n_turns``, ``text`` and ``loss_mask``.

        ``turns`` must contain the key columns, a ``position`` unique within each conversation, ``role`` and ``text``;
        nulls are treated as empty. The mask has one span per turn with a trained role, covering its text but not its
        markers: ``start`` and ``end`` are code point offsets, and ``byte_start`` and ``byte_end`` are UTF-8 offsets.
        """
        header = F.concat(
            F.lit(self.role_start), self.escape("role"), F.lit(self.role_end)
        )
        is_trained = F.col("role").isin(list(self.trained_roles))
        # Aliasing the keys avoids column name collisions and preserves any partitioning on them, saving a shuffle.
        key_aliases = [f"key_{index}" for index in range(len(keys))]
        parts_df = turns.select(
            *keys, "position", is_trained, header, self.escape("text")
        )
        parts_df = parts_df.toDF(*key_aliases, "position", "is_trained", "head", "body")

        running_window = (
            Window.partitionBy(key_aliases)
            .orderBy("position")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        bounds = []
        for prefix, length_fn in (("", F.length), ("byte_", F.octet_length)):
            turn_end_length = length_fn(F.lit(self.turn_end))
            end = (
                F.sum(length_fn("head") + length_fn("body") + turn_end_length).over(
                    running_window
                )
                - turn_end_length
            )
            bounds += [
                (end - length_fn("body")).alias(f"{prefix}start"),
                end.alias(f"{prefix}end"),
            ]
        span = F.when(F.col("is_trained"), F.struct(*bounds)).alias("span")
        turn = F.struct(
            "position", F.concat("head", "body", F.lit(self.turn_end)).alias("text")
        ).alias("turn")

        text = F.array_join(F.sort_array(F.collect_list("turn"))["text"], "").alias(
            "text"
        )
        loss_mask = F.sort_array(F.collect_list("span")).alias("loss_mask")
        formatted_df = (
            parts_df.select(*key_aliases, turn, span)
            .groupBy(key_aliases)
            .agg(F.count("*"), text, loss_mask)
        )
        return formatted_df.toDF(*keys, "n_turns", "text", "loss_mask")

    def parse(self, text: Column | str) -> Column:
        """Parse a formatted conversation back into the original ``role`` and ``text`` of each turn."""

        def parse_turn(turn: Column) -> Column:
            role_end = F.instr(turn, self.role_end)
            role = F.substr(turn, F.lit(1), role_end - 1)
            body = F.substr(turn, role_end + len(self.role_end))
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(body).alias("text")
            )

        turns = F.array_remove(F.split(text, _escape_regex(self.turn_end)), "")
        return F.transform(
            F.transform(
                turns, lambda turn: F.substr(turn, F.lit(len(self.role_start) + 1))
            ),
            parse_turn,
        )

    def masked_texts(self, text: str, loss_mask: str) -> Column:
        """Return the unescaped text covered by each span of the loss mask."""

        def extract_spans(text_bytes: Column) -> Column:
            def extract_span(span: Column) -> Column:
                start = span["byte_start"].cast("int")
                end = span["byte_end"].cast("int")
                return self.unescape(
                    F.substr(text_bytes, start + 1, end - start).cast("string")
                )

            return F.transform(loss_mask, extract_span)

        # Bind the text to a lambda argument so it is cast to binary once rather than once per span.
        return F.transform(F.array(F.col(text).cast("binary")), extract_spans)[0]
