"""Text templates for the grants, headers and references of well-known licences."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One text variant of a licence.

    ``key_words`` distinguish it from similar licences: a match must contain all of them, with no words inserted
    between adjacent ones.
    """

    license: str
    category: str
    text: str
    key_words: str = ""


# Standard grants and headers, as published by the licence stewards.
_MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation
the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
"""
_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
"""
_BSD_GRANT = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
"""
_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_GNU_HEADER = """
is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the
Free Software Foundation, either version {version} of the License, or (at your option) any later version.
"""
_GNU_LICENSES = {
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}
_GNU_VARIANTS = (
    _GNU_HEADER,
    "under the terms of the GNU {name} as published by the Free Software Foundation; version {version}",
    "licensed under the GNU {name}, version {version}",
    "GNU {name} Version {version}",
)
# Creative Commons licence elements with their spelling variants, and the valid combinations and versions.
_CC_ELEMENTS = {
    "BY": ("Attribution",),
    "NC": ("NonCommercial", "Non-Commercial"),
    "ND": (
        "NoDerivatives",
        "No Derivatives",
        "NoDerivs",
        "No Derivs",
        "No Derivative Works",
    ),
    "SA": ("ShareAlike", "Share Alike"),
}
_CC_CATEGORIES = {"BY": "permissive", "BY-SA": "copyleft"} | dict.fromkeys(
    ("BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"), "restricted"
)
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
# Words that change or negate the licence when inserted into a template's text.
QUALIFIERS = frozenset(
    b"not no non nc nd sa noncommercial noderivs noderivatives sharealike lesser affero".split()
)
ALL_RIGHTS_RESERVED = "All-Rights-Reserved"


def _creative_commons_templates() -> Iterator[LicenseTemplate]:
    for (terms, category), version in product(_CC_CATEGORIES.items(), _CC_VERSIONS):
        long_names = (
            "-".join(words)
            for words in product(*map(_CC_ELEMENTS.get, terms.split("-")))
        )
        for name in (
            f"CC {terms}",
            *(f"Creative Commons {long_name}" for long_name in long_names),
        ):
            yield LicenseTemplate(
                f"CC-{terms}-{version}",
                category,
                f"{name} {version}",
                f"{name} {version}",
            )
        url = f"creativecommons.org/licenses/{terms}/{version}"
        yield LicenseTemplate(f"CC-{terms}-{version}", category, url, url)


_NOTICES = (
    LicenseTemplate("MIT", "permissive", _MIT_GRANT),
    LicenseTemplate("MIT", "permissive", "Released under the MIT License", "MIT"),
    LicenseTemplate("MIT", "permissive", "Licensed under the MIT License", "MIT"),
    LicenseTemplate("ISC", "permissive", _ISC_GRANT),
    LicenseTemplate("BSD-2-Clause", "permissive", _BSD_GRANT),
    LicenseTemplate(
        "BSD-3-Clause", "permissive", _BSD_GRANT + _BSD_THIRD_CLAUSE, "endorse"
    ),
    LicenseTemplate("Apache-2.0", "permissive", _APACHE_HEADER, "Apache 2"),
    LicenseTemplate(
        "Apache-2.0",
        "permissive",
        "Licensed under the Apache License, Version 2.0",
        "Apache 2",
    ),
    LicenseTemplate(
        "Unlicense",
        "permissive",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate(
        "CC0-1.0", "permissive", "CC0 1.0 Universal Public Domain Dedication", "CC0"
    ),
    LicenseTemplate("MPL-2.0", "copyleft", _MOZILLA_HEADER, "Mozilla 2"),
    *(
        LicenseTemplate(
            spdx_id,
            "copyleft",
            variant.format(name=name, version=version),
            f"GNU {name} version {version}",
        )
        for spdx_id, (name, version) in _GNU_LICENSES.items()
        for variant in _GNU_VARIANTS
    ),
    *_creative_commons_templates(),
)
_SPDX_TAGS = (
    LicenseTemplate(
        spdx_id,
        category,
        f"SPDX-License-Identifier: {spdx_id}",
        f"Identifier {spdx_id}",
    )
    for spdx_id, category in dict(template[:2] for template in _NOTICES).items()
)
TEMPLATES = (
    *_NOTICES,
    *_SPDX_TAGS,
    LicenseTemplate(ALL_RIGHTS_RESERVED, "restricted", "All rights reserved"),
)
