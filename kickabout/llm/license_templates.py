"""Text templates for license detection, each labelled with its SPDX identifier."""

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    license: str
    text: str


# License names as they appear in notices, e.g. "released under the MIT License".
_NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "GNU AGPL v3"),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License"),
    "CC0-1.0": ("CC0 1.0",),
    "GFDL-1.3": ("GNU Free Documentation License, Version 1.3",),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU GPL v2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU GPL v3"),
    "ISC": ("ISC License",),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "GNU LGPL v3"),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License, v. 2.0", "Mozilla Public License 2.0"),
}
_NOTICE_PREFIXES = ("under", "under the", "under the terms of the")

# The elements of the Creative Commons licenses, their combinations, and the versions in use.
_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_LICENSES = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
_CC_VERSIONS = ("3.0", "4.0")

# Grant clauses from the license texts or their standard file headers.
_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
_GNU = """is free software: you can redistribute it and/or modify it under the terms of the GNU {}
General Public License as published by the Free Software Foundation, either version {} of the
License, or (at your option) any later version."""
_GRANTS = {
    "AGPL-3.0": _GNU.format("Affero", "3"),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not
        use this file except in compliance with the License. You may obtain a copy of the License
        at""",
    "BSD-2-Clause": _BSD,
    "BSD-3-Clause": f"""{_BSD} Neither the name of the copyright holder nor the names of its
        contributors may be used to endorse or promote products derived from this software without
        specific prior written permission.""",
    "GPL-2.0": _GNU.format("", "2"),
    "GPL-3.0": _GNU.format("", "3"),
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "LGPL-2.1": _GNU.format("Lesser", "2.1"),
    "LGPL-3.0": _GNU.format("Lesser", "3"),
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone
        is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
        source code form or as a compiled binary, for any purpose, commercial or non-commercial, and
        by any means.""",
}


def _build_common_templates() -> Iterator[LicenseTemplate]:
    for spdx_id, text in _GRANTS.items():
        yield LicenseTemplate(spdx_id, text)
    for spdx_id, names in _NAMES.items():
        yield LicenseTemplate(spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for prefix, name in product(_NOTICE_PREFIXES, names):
            yield LicenseTemplate(spdx_id, f"{prefix} {name}")
    for code, version in product(_CC_LICENSES, _CC_VERSIONS):
        name = "-".join(_CC_ELEMENTS[element] for element in code.split("-"))
        for text in (f"CC {code} {version}", f"Creative Commons {name} {version}"):
            yield LicenseTemplate(f"CC-{code}-{version}", text)


TEMPLATES = tuple(_build_common_templates())
