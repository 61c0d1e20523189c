"""Default templates for the license scanner, labelled with their SPDX identifiers."""

from dataclasses import dataclass

PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
NON_COMMERCIAL = "non-commercial"
PROPRIETARY = "proprietary"
# Ordered from least to most restrictive.
CATEGORIES = (PERMISSIVE, COPYLEFT, NON_COMMERCIAL, PROPRIETARY)


@dataclass(frozen=True)
class Template:
    """Reference text for one variant of a license notice.

    Attributes:
        essential: Required words from the text that distinguish this license from similar ones.
            All of them must be aligned for a match, regardless of overall coverage.
    """

    license: str
    category: str
    text: str
    essential: str = ""


_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the
    above copyright notice, this list of conditions and the following disclaimer. Redistributions
    in binary form must reproduce the above copyright notice, this list of conditions and the
    following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_NO_ENDORSEMENT = """
    Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.
"""
_MIT_GRANT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice shall be included in all copies or substantial portions of the
    Software.
"""
_ISC_GRANT = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without
    fee is hereby granted, provided that the above copyright notice and this permission notice
    appear in all copies.
"""
_APACHE_HEADER = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
    in compliance with the License. You may obtain a copy of the License at
    http://www.apache.org/licenses/LICENSE-2.0
"""
_MPL_HEADER = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
    of the MPL was not distributed with this file, You can obtain one at
    https://mozilla.org/MPL/2.0/.
"""
_UNLICENSE_GRANT = """
    This is free and unencumbered software released into the public domain. Anyone is free to copy,
    modify, publish, use, compile, sell, or distribute this software, either in source code form or
    as a compiled binary, for any purpose, commercial or non-commercial, and by any means.
"""
_GNU_HEADER = """
    is free software: you can redistribute it and/or modify it under the terms of the {name} as
    published by the Free Software Foundation, either version {version} of the License
"""

# GNU licenses as (abbreviation, full name, version).
_GNU_LICENSES = (
    ("GPL", "GNU General Public License", "2"),
    ("GPL", "GNU General Public License", "3"),
    ("LGPL", "GNU Lesser General Public License", "2.1"),
    ("LGPL", "GNU Lesser General Public License", "3"),
    ("AGPL", "GNU Affero General Public License", "3"),
)

# Creative Commons 4.0 licenses as (abbreviation, full name, category).
_CREATIVE_COMMONS_LICENSES = (
    ("BY", "Attribution", PERMISSIVE),
    ("BY-SA", "Attribution-ShareAlike", COPYLEFT),
    ("BY-ND", "Attribution-NoDerivatives", PROPRIETARY),
    ("BY-NC", "Attribution-NonCommercial", NON_COMMERCIAL),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", NON_COMMERCIAL),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", PROPRIETARY),
)


def _build_statement_template(
    spdx_id: str, category: str, name: str, essential: str = ""
) -> Template:
    """Build a "licensed under" template. Also matches "released under", "distributed under" etc."""
    return Template(spdx_id, category, f"licensed under {name}", essential or name)


def _build_gnu_templates(
    abbreviation: str, name: str, version: str
) -> tuple[Template, ...]:
    spdx_id = f"{abbreviation}-{float(version)}"
    essential = f"{name} {version}"
    return (
        Template(
            spdx_id, COPYLEFT, _GNU_HEADER.format(name=name, version=version), essential
        ),
        _build_statement_template(
            spdx_id, COPYLEFT, f"the {name}, version {version}", essential
        ),
    )


def _build_creative_commons_templates(
    abbreviation: str, full_name: str, category: str
) -> tuple[Template, ...]:
    names = f"CC {abbreviation} 4.0", f"Creative Commons {full_name} 4.0"
    return tuple(
        _build_statement_template(f"CC-{abbreviation}-4.0", category, name)
        for name in names
    )


TEMPLATES = (
    Template("MIT", PERMISSIVE, _MIT_GRANT),
    _build_statement_template("MIT", PERMISSIVE, "the MIT License", "MIT License"),
    Template("ISC", PERMISSIVE, _ISC_GRANT),
    _build_statement_template("ISC", PERMISSIVE, "the ISC License", "ISC License"),
    Template("BSD-2-Clause", PERMISSIVE, _BSD_CONDITIONS),
    _build_statement_template(
        "BSD-2-Clause", PERMISSIVE, "the BSD 2-Clause License", "BSD 2-Clause"
    ),
    Template(
        "BSD-3-Clause", PERMISSIVE, _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT, "endorse"
    ),
    _build_statement_template(
        "BSD-3-Clause", PERMISSIVE, "the BSD 3-Clause License", "BSD 3-Clause"
    ),
    Template("Apache-2.0", PERMISSIVE, _APACHE_HEADER, "Apache 2"),
    _build_statement_template(
        "Apache-2.0", PERMISSIVE, "the Apache License, Version 2.0", "Apache 2"
    ),
    Template("Unlicense", PERMISSIVE, _UNLICENSE_GRANT),
    _build_statement_template("CC0-1.0", PERMISSIVE, "CC0 1.0"),
    Template("MPL-2.0", COPYLEFT, _MPL_HEADER, "Mozilla 2"),
    _build_statement_template(
        "MPL-2.0", COPYLEFT, "the Mozilla Public License 2.0", "Mozilla 2"
    ),
    *(template for spec in _GNU_LICENSES for template in _build_gnu_templates(*spec)),
    *(
        template
        for spec in _CREATIVE_COMMONS_LICENSES
        for template in _build_creative_commons_templates(*spec)
    ),
    Template("LicenseRef-All-Rights-Reserved", PROPRIETARY, "All rights reserved"),
)
