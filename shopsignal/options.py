"""Validation of job arguments."""

from typing import Any, get_args


def require_choice(option_name: str, value: str, choices: Any) -> None:
    """Raise ``ValueError`` if ``value`` is not allowed by the ``Literal`` type ``choices``."""
    if value not in get_args(choices):
        raise ValueError(
            f"unknown {option_name} {value!r}; choose from {', '.join(get_args(choices))}"
        )
