"""Settings for the ingest job."""

from dataclasses import dataclass
from typing import Literal, get_args

from weirhouse.columns import CLIENT_TIME_FIELD, CLIENT_TIME_FORMAT, HEADER_BYTES

StartingPosition = Literal["latest", "earliest"]
DecodeMode = Literal["permissive", "strict", "quarantine"]
SchemaChoice = Literal["latest", "writer"]


def require_positive(name: str, value: int) -> int:
    """Return ``value`` if it is a positive whole number."""
    if isinstance(value, bool) or not isinstance(value, int) or value < 1:
        raise ValueError(f"{name} must be a positive whole number, not {value!r}")
    return value


def _require_one_of(name: str, value: str, choices: tuple[str, ...]) -> None:
    if value not in choices:
        raise ValueError(f"{name} must be one of {', '.join(choices)}, not {value!r}")


@dataclass(frozen=True)
class IngestSettings:
    """Settings for reading, decoding and writing messages.

    Attributes:
        job_name: Name used for the job's checkpoint and quarantine folders.
        trigger_seconds: Trigger interval; 0 starts a micro-batch as soon as data is available.
        starting_position: Starting offsets for a job that has no checkpoint.
        max_messages_per_second: Rate limit across all topics.
        max_batch_messages: Maximum batch size; overrides the rate limit times the trigger interval.
        schema_choice: Decode with the topic's latest schema or the writer schema identified by
            the message header.
        decode_mode: How to handle a message that fails to decode. ``permissive`` writes it with a
            null payload, ``strict`` fails its topic, ``quarantine`` quarantines it with a reason.
        use_avro_connector: Use ``from_avro`` for permissive decoding with the latest schema when
            the spark-avro package is available.
        header_bytes: Length of the header before the Avro record: magic byte (0) and schema ID.
        client_time_field: Payload field that holds the client timestamp.
        client_time_format: Format of the client timestamp.
        clash_prefix: Prefix for payload fields whose names collide with a table column. If unset,
            a collision is an error.
        bucket_minutes: Width of the ``minute`` partitions.
        max_files: Maximum files per table partition per batch; None allows one per core.
        target_file_bytes: Target number of message bytes per output file.
        concurrent_topics: Maximum number of topics written concurrently within a batch.
    """

    job_name: str = "ingest"
    trigger_seconds: int = 30 * 60
    starting_position: StartingPosition = "latest"
    max_messages_per_second: int = 30_000
    max_batch_messages: int | None = None
    schema_choice: SchemaChoice = "latest"
    decode_mode: DecodeMode = "permissive"
    use_avro_connector: bool = True
    header_bytes: int = HEADER_BYTES
    client_time_field: str = CLIENT_TIME_FIELD
    client_time_format: str = CLIENT_TIME_FORMAT
    clash_prefix: str | None = None
    bucket_minutes: int = 30
    max_files: int | None = 5
    target_file_bytes: int = 32 * 1024**2
    concurrent_topics: int = 8

    def __post_init__(self) -> None:
        _require_one_of(
            "starting_position", self.starting_position, get_args(StartingPosition)
        )
        _require_one_of("schema_choice", self.schema_choice, get_args(SchemaChoice))
        _require_one_of("decode_mode", self.decode_mode, get_args(DecodeMode))
        for name in (
            "max_messages_per_second",
            "batch_cap",
            "bucket_minutes",
            "target_file_bytes",
            "concurrent_topics",
        ):
            require_positive(name, getattr(self, name))
        if self.max_files is not None:
            require_positive("max_files", self.max_files)
        for name in ("trigger_seconds", "header_bytes"):
            if getattr(self, name) < 0:
                raise ValueError(f"{name} cannot be negative")
        if self.schema_choice == "writer" and self.header_bytes < 2:
            raise ValueError(
                "writer schemas need header_bytes with room for a schema id"
            )

    @property
    def has_own_cap(self) -> bool:
        """Whether an explicit batch size limit or a non-default rate limit is set."""
        is_default_rate = (
            self.max_messages_per_second == IngestSettings.max_messages_per_second
        )
        return self.max_batch_messages is not None or not is_default_rate

    @property
    def batch_cap(self) -> int:
        """The maximum number of messages per batch."""
        if self.max_batch_messages is not None:
            return self.max_batch_messages
        return self.max_messages_per_second * max(self.trigger_seconds, 1)


DEFAULT_SETTINGS = IngestSettings()
