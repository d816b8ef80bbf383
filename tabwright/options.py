"""Expose a job's keyword-only parameters as command-line options."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable
from dataclasses import is_dataclass, replace
from typing import Any


def add_options(parser: argparse.ArgumentParser, job: Callable[..., Any]) -> None:
    """Add an option per keyword-only parameter, typed by its default. Dataclasses expand to one option per field."""
    for param_name, param_default in _get_keyword_defaults(job).items():
        for name, default in (
            vars(param_default)
            if is_dataclass(param_default)
            else {param_name: param_default}
        ).items():
            default_text = (
                " ".join(map(str, default)) if isinstance(default, tuple) else default
            )
            flag = f"--{name.replace('_', '-')}"
            parser.add_argument(
                flag,
                default=default,
                help=f"default: {default_text}",
                **_infer_argument_spec(default),
            )


def get_job_kwargs(job: Callable[..., Any], args: argparse.Namespace) -> dict[str, Any]:
    """Build the job's keyword arguments from the parsed options, including ``output`` if the job accepts it."""
    kwargs = {"output": args.output} if has_parameter(job, "output") else {}
    for name, default in _get_keyword_defaults(job).items():
        if is_dataclass(default):
            kwargs[name] = replace(
                default, **{field: getattr(args, field) for field in vars(default)}
            )
        else:
            kwargs[name] = getattr(args, name)
    return kwargs


def has_parameter(function: Callable[..., Any], name: str) -> bool:
    """Return whether the function has a parameter with the given name."""
    return name in inspect.signature(function).parameters


def _get_keyword_defaults(job: Callable[..., Any]) -> dict[str, Any]:
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.kind is param.KEYWORD_ONLY
    }


def _infer_argument_spec(default: Any) -> dict[str, Any]:
    """Infer ``add_argument`` settings from a default value. ``None`` means an integer limit that is disabled."""
    if isinstance(default, bool):
        return {"action": argparse.BooleanOptionalAction}
    if isinstance(default, tuple):
        return {"type": type(default[0]), "nargs": "*"}
    return {"type": int if default is None else type(default)}
