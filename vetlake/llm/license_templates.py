"""Text templates for detecting common public licenses, labelled with their SPDX identifiers."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    license: str
    wording: str


_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

_GNU_NOTICE = """
This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
"""

# Grant clauses and standard file headers, keyed by SPDX identifier.
_GRANT_TEXTS = {
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of
        the Software.
    """,
    "ISC": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.
    """,
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": f"""{_BSD_CONDITIONS}
        Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
        products derived from this software without specific prior written permission.
    """,
    "Apache-2.0": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at
    """,
    "MPL-2.0": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
    """,
    "Unlicense": """
        This is free and unencumbered software released into the public domain.
    """,
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

# GNU licenses as (short name, full name, versions).
_GNU_FAMILY = (
    ("GPL", "GNU General Public License", ("2", "3")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
    ("AGPL", "GNU Affero General Public License", ("3",)),
)

# Creative Commons license elements, their valid combinations and current versions.
_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("3.0", "4.0")

# Names used for the remaining licenses in one-line notices.
_LICENSE_NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "Apache-2.0": ["Apache License 2.0", "Apache 2.0"],
    "MPL-2.0": ["Mozilla Public License 2.0"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0"],
}


def default_templates() -> list[LicenseTemplate]:
    """Return the built-in templates: each license's grant clause or file header, one-line notices and SPDX tag."""
    templates = [LicenseTemplate(*grant) for grant in _GRANT_TEXTS.items()]
    aliases_by_id = dict(_LICENSE_NAMES)
    for short_name, name, versions in _GNU_FAMILY:
        for version in versions:
            spdx_id = f"{short_name}-{float(version)}"
            aliases_by_id[spdx_id] = [
                f"{name} {version}",
                f"{short_name} {version}",
                f"GNU {short_name} {version}",
            ]
            templates.append(
                LicenseTemplate(
                    f"{spdx_id}-or-later",
                    _GNU_NOTICE.format(name=name, version=version),
                )
            )
    for elements in _CC_LICENSES:
        full_name = "-".join(_CC_ELEMENTS[element] for element in elements.split("-"))
        for version in _CC_VERSIONS:
            aliases_by_id[f"CC-{elements}-{version}"] = [
                f"CC {elements} {version}",
                f"Creative Commons {full_name} {version}",
            ]
    for spdx_id, aliases in aliases_by_id.items():
        templates += [LicenseTemplate(spdx_id, f"under the {name}") for name in aliases]
        templates.append(
            LicenseTemplate(spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        )
    return templates
