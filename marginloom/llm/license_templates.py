"""Templates for common licenses: titles, one-line notices, standard headers and short texts."""

from __future__ import annotations

PROPRIETARY = "LicenseRef-All-Rights-Reserved"


def _gnu_templates(
    name: str, abbreviation: str, version: str, release_date: str
) -> tuple[str, ...]:
    return (
        f"GNU {name} Version {version}, {release_date}",
        f"Licensed under the GNU {name}, version {version}.",
        f"Licensed under the {abbreviation} v{version}.",
        f"""This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU {name} as published by the Free Software Foundation, either version {version} of
        the License, or (at your option) any later version.""",
    )


def _creative_commons_templates(code: str, name: str) -> dict[str, tuple[str, ...]]:
    return {
        f"CC-{code}-{version}": (
            f"Licensed under CC {code} {version}.",
            f"Creative Commons {name} {version}",
            f"This work is licensed under a Creative Commons {name} {version} {jurisdiction} License.",
        )
        for version, jurisdiction in (("3.0", "Unported"), ("4.0", "International"))
    }


_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met: Redistributions of source code must
    retain the above copyright notice, this list of conditions and the following disclaimer.
    Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may
    be used to endorse or promote products derived from this software without specific prior written
    permission."""

# Official license wording, keyed by SPDX identifier.
TEMPLATES: dict[str, tuple[str, ...]] = {
    "MIT": (
        "MIT License",
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    ),
    "ISC": (
        "ISC License",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License", _BSD_TERMS),
    "BSD-3-Clause": ("BSD 3-Clause License", f"{_BSD_TERMS} {_BSD_ENDORSEMENT}"),
    "Apache-2.0": (
        "Apache License Version 2.0, January 2004",
        "Licensed under the Apache License, Version 2.0.",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at. Unless
        required by applicable law or agreed to in writing, software distributed under the License
        is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either
        express or implied. See the License for the specific language governing permissions and
        limitations under the License.""",
    ),
    "MPL-2.0": (
        "Mozilla Public License Version 2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    ),
    "GPL-2.0": _gnu_templates("General Public License", "GPL", "2", "June 1991"),
    "GPL-3.0": _gnu_templates("General Public License", "GPL", "3", "29 June 2007"),
    "LGPL-2.1": _gnu_templates(
        "Lesser General Public License", "LGPL", "2.1", "February 1999"
    ),
    "LGPL-3.0": _gnu_templates(
        "Lesser General Public License", "LGPL", "3", "29 June 2007"
    ),
    "AGPL-3.0": _gnu_templates(
        "Affero General Public License", "AGPL", "3", "19 November 2007"
    ),
    **_creative_commons_templates("BY", "Attribution"),
    **_creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    **_creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    **_creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    **_creative_commons_templates("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    **_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC0-1.0": ("CC0 1.0 Universal", "CC0 1.0 Universal Public Domain Dedication"),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    PROPRIETARY: ("All rights reserved.",),
}
