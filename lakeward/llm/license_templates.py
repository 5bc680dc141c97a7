"""Templates of public license notices, each labelled with its SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple


class Template(NamedTuple):
    license: str
    text: str


# License names used in short notices.
_NAME_TEMPLATES = (
    Template("Apache-2.0", "Apache 2.0 License"),
    Template("BSD-2-Clause", "BSD 2-Clause License"),
    Template("BSD-2-Clause", "BSD 2-Clause"),
    Template("BSD-2-Clause", "2-Clause BSD"),
    Template("BSD-2-Clause", "Simplified BSD License"),
    Template("BSD-3-Clause", "BSD 3-Clause License"),
    Template("BSD-3-Clause", "BSD 3-Clause"),
    Template("BSD-3-Clause", "3-Clause BSD"),
    Template("BSD-3-Clause", "Modified BSD License"),
    Template("BSD-3-Clause", "New BSD License"),
    Template("CC0-1.0", "CC0 1.0"),
    Template("CC0-1.0", "CC0 1.0 Universal"),
    Template("CC-BY-4.0", "Creative Commons Attribution 4.0"),
    Template("CC-BY-4.0", "CC BY 4.0"),
    Template("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    Template("CC-BY-NC-4.0", "CC BY-NC 4.0"),
    Template(
        "CC-BY-NC-ND-4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0",
    ),
    Template("CC-BY-NC-ND-4.0", "CC BY-NC-ND 4.0"),
    Template(
        "CC-BY-NC-SA-4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0"
    ),
    Template("CC-BY-NC-SA-4.0", "CC BY-NC-SA 4.0"),
    Template("CC-BY-ND-4.0", "Creative Commons Attribution-NoDerivatives 4.0"),
    Template("CC-BY-ND-4.0", "CC BY-ND 4.0"),
    Template("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    Template("CC-BY-SA-4.0", "CC BY-SA 4.0"),
    Template("ISC", "ISC License"),
    Template("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    Template("MIT", "the MIT License"),
    Template("MIT", "MIT License"),
    Template("MIT", "Licensed under MIT"),
    Template("Unlicense", "the Unlicense"),
)

# License names that take a version suffix, keyed by the SPDX identifier ending in that version.
_VERSIONED_LICENSE_NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License", "Affero GPL", "AGPL"),
    "Apache-2.0": ("Apache License", "Apache Software License"),
    "GPL-2.0": ("GNU General Public License", "GPL"),
    "GPL-3.0": ("GNU General Public License", "GPL"),
    "LGPL-2.0": (
        "GNU Library General Public License",
        "GNU Lesser General Public License",
        "LGPL",
    ),
    "LGPL-2.1": ("GNU Lesser General Public License", "Lesser GPL", "LGPL"),
    "LGPL-3.0": ("GNU Lesser General Public License", "Lesser GPL", "LGPL"),
    "MPL-2.0": ("Mozilla Public License", "MPL"),
}


def _versioned_name_variants(name: str, version: str) -> Iterator[str]:
    """Yield common spellings of a versioned name. A bare digit is too ambiguous to include."""
    yield f"{name} {version}"
    for number in sorted({version, version.removesuffix(".0")}):
        yield from (
            f"{name}, version {number}",
            f"{name} v{number}",
            f"{name}, v. {number}",
        )
        if name.endswith("PL"):
            yield f"{name}v{number}"


_NAME_TEMPLATES += tuple(
    Template(license, text)
    for license, names in _VERSIONED_LICENSE_NAMES.items()
    for name in names
    for text in _versioned_name_variants(name, license.rpartition("-")[2])
)
_NAME_TEMPLATES += tuple(
    Template(license, text.replace(" License", " Licence"))
    for license, text in _NAME_TEMPLATES
    if " License" in text
)

# License grants and standard headers, excluding the disclaimers that many licenses share.
_GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the
    terms of the GNU General Public License as published by the Free Software Foundation, either
    version {} of the License, or (at your option) any later version."""
_BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification,
    are permitted provided that the following conditions are met: Redistributions of source code
    must retain the above copyright notice, this list of conditions and the following disclaimer.
    Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_GRANT_TEMPLATES = (
    Template(
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
        file except in compliance with the License. You may obtain a copy of the License at""",
    ),
    Template("BSD-2-Clause", _BSD_CLAUSES),
    Template(
        "BSD-3-Clause",
        f"""{_BSD_CLAUSES} Neither the name of the copyright holder nor the names of its
        contributors may be used to endorse or promote products derived from this software without
        specific prior written permission.""",
    ),
    Template("GPL-2.0", _GPL_HEADER.format(2)),
    Template("GPL-3.0", _GPL_HEADER.format(3)),
    Template(
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    ),
    Template(
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    ),
    Template(
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

_SPDX_TAGS = tuple(
    Template(name, f"SPDX-License-Identifier: {name}")
    for name in sorted(
        {template.license for template in _NAME_TEMPLATES + _GRANT_TEMPLATES}
    )
)

TEMPLATES = _NAME_TEMPLATES + _GRANT_TEMPLATES + _SPDX_TAGS
