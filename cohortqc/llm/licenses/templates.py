"""Text templates for detecting well-known licenses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text for a license. ``form`` is ``notice`` (one line), ``header`` or ``text``."""

    license: str
    form: str
    text: str


# Published license texts and standard headers, without their copyright lines and disclaimers.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at"""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at"""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""

_GNU_NOTICE_TEMPLATE = """is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version."""

# SPDX identifier, name and version of the GNU licenses.
_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)

# Abbreviation and full name of the Creative Commons licenses.
_CREATIVE_COMMONS_LICENSES = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

DEFAULT_TEMPLATES = (
    LicenseTemplate("MIT", "notice", "under the MIT License"),
    LicenseTemplate("MIT", "text", _MIT),
    LicenseTemplate("ISC", "notice", "under the ISC License"),
    LicenseTemplate("ISC", "text", _ISC),
    LicenseTemplate("BSD-2-Clause", "notice", "BSD 2-Clause"),
    LicenseTemplate("BSD-2-Clause", "text", _BSD),
    LicenseTemplate("BSD-3-Clause", "notice", "BSD 3-Clause"),
    LicenseTemplate("BSD-3-Clause", "text", f"{_BSD} {_BSD_THIRD_CLAUSE}"),
    LicenseTemplate("Apache-2.0", "notice", "Apache License, Version 2.0"),
    LicenseTemplate("Apache-2.0", "notice", "Apache License 2.0"),
    LicenseTemplate("Apache-2.0", "header", _APACHE),
    LicenseTemplate("MPL-2.0", "notice", "Mozilla Public License Version 2.0"),
    LicenseTemplate("MPL-2.0", "header", _MOZILLA),
    LicenseTemplate("Unlicense", "text", _UNLICENSE),
    LicenseTemplate("CC0-1.0", "notice", "CC0 1.0"),
    LicenseTemplate("All-Rights-Reserved", "notice", "All rights reserved"),
    *(
        LicenseTemplate(identifier, form, template.format(name=name, version=version))
        for identifier, name, version in _GNU_LICENSES
        for form, template in (
            ("notice", "{name}, version {version}"),
            ("notice", "{name} v{version}"),
            ("header", _GNU_NOTICE_TEMPLATE),
        )
    ),
    *(
        LicenseTemplate(f"CC-{abbreviation}-{version}", "notice", f"{name} {version}")
        for abbreviation, full_name in _CREATIVE_COMMONS_LICENSES
        for name in (f"CC {abbreviation}", f"Creative Commons {full_name}")
        for version in ("3.0", "4.0")
    ),
    *(
        LicenseTemplate(identifier, "notice", f"License-Identifier: {identifier}")
        for identifier in (
            "MIT",
            "ISC",
            "Apache-2.0",
            "MPL-2.0",
            *(entry[0] for entry in _GNU_LICENSES),
        )
    ),
)
