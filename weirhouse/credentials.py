"""Resolve references to secrets stored outside the deployment configuration."""

import os
from collections.abc import Mapping
from pathlib import Path

Secret = str | Mapping[str, str]


def resolve_secret(setting: Secret) -> str:
    """Resolve a secret reference given as a TOML table, or return a plain value unchanged.

    ``{ env = "NAME" }`` reads an environment variable and ``{ file = "/path" }`` a mounted file.
    ``{ ssm = "/name", region = "..." }`` reads from AWS Parameter Store and requires boto3.
    """
    match setting:
        case {"env": name}:
            if name not in os.environ:
                raise LookupError(f"the environment variable {name} is not set")
            return os.environ[name]
        case {"file": path}:
            return Path(path).read_text(encoding="utf-8").removesuffix("\n")
        case {"ssm": name}:
            return _get_ssm_parameter(name, setting.get("region"))
        case Mapping():
            raise ValueError(
                f"a secret needs env, file or ssm, not {', '.join(setting)}"
            )
    return setting


def _get_ssm_parameter(name: str, region: str | None) -> str:
    try:
        import boto3
    except ImportError as error:
        raise ImportError(
            f"reading {name} needs boto3; install weirhouse[aws]"
        ) from error
    ssm_client = boto3.client("ssm", region_name=region)
    return ssm_client.get_parameter(Name=name, WithDecryption=True)["Parameter"][
        "Value"
    ]
