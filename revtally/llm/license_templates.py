"""Text templates for common public licence notices, labelled by SPDX identifier."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A notice template. The `required` words distinguish it from similar ones and must all align."""

    license: str
    required: str
    text: str


# Creative Commons licence terms, from abbreviation to full name.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# One-line notices consist of a prefix followed by a licence name.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
)
_LICENSE_NAME_TEMPLATES = (
    LicenseTemplate("MIT", "MIT", "the MIT License"),
    LicenseTemplate("ISC", "ISC", "the ISC License"),
    LicenseTemplate("Apache-2.0", "Apache 2", "the Apache License, Version 2.0"),
    LicenseTemplate("BSD-2-Clause", "BSD 2", "the BSD 2-Clause License"),
    LicenseTemplate("BSD-3-Clause", "BSD 3", "the BSD 3-Clause License"),
    LicenseTemplate("MPL-2.0", "Mozilla 2", "the Mozilla Public License, version 2.0"),
    LicenseTemplate("GPL-2.0", "GNU 2", "the GNU General Public License, version 2"),
    LicenseTemplate("GPL-3.0", "GNU 3", "the GNU General Public License, version 3"),
    LicenseTemplate(
        "LGPL-3.0", "Lesser 3", "the GNU Lesser General Public License, version 3"
    ),
    LicenseTemplate(
        "AGPL-3.0", "Affero 3", "the GNU Affero General Public License, version 3"
    ),
    LicenseTemplate("CC0-1.0", "CC0", "CC0 1.0"),
    *(
        LicenseTemplate(
            f"CC-{abbreviation}-{version}", f"{name} {version}", f"{name} {version}"
        )
        for abbreviation, full_name in _CREATIVE_COMMONS.items()
        for name in (f"CC {abbreviation}", f"Creative Commons {full_name}")
        for version in ("3.0", "4.0")
    ),
)

_GNU_NOTICE = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    GNU {kind} Public License as published by the Free Software Foundation, either version {version}
    of the License, or (at your option) any later version."""

_BSD_TERMS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the
    above copyright notice, this list of conditions and the following disclaimer. Redistributions
    in binary form must reproduce the above copyright notice, this list of conditions and the
    following disclaimer in the documentation and/or other materials provided with the
    distribution."""

# Standard licence headers and permission grants.
_NOTICE_TEMPLATES = (
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "reserved", "All rights reserved."
    ),
    LicenseTemplate(
        "MIT",
        "permission sublicense",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    ),
    LicenseTemplate(
        "ISC",
        "permission fee appear",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    LicenseTemplate(
        "Apache-2.0",
        "Apache 2",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    ),
    LicenseTemplate("BSD-2-Clause", "redistributions", _BSD_TERMS),
    LicenseTemplate(
        "BSD-3-Clause",
        "redistributions endorse",
        f"""{_BSD_TERMS} Neither the name of the copyright holder nor the names of its contributors
        may be used to endorse or promote products derived from this software without specific
        prior written permission.""",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "Mozilla 2",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    ),
    LicenseTemplate("GPL-2.0", "GNU 2", _GNU_NOTICE.format(kind="General", version=2)),
    LicenseTemplate("GPL-3.0", "GNU 3", _GNU_NOTICE.format(kind="General", version=3)),
    LicenseTemplate(
        "LGPL-3.0", "Lesser 3", _GNU_NOTICE.format(kind="Lesser General", version=3)
    ),
    LicenseTemplate(
        "AGPL-3.0", "Affero 3", _GNU_NOTICE.format(kind="Affero General", version=3)
    ),
    LicenseTemplate(
        "Unlicense",
        "unencumbered",
        "This is free and unencumbered software released into the public domain.",
    ),
)

TEMPLATES = (
    *_NOTICE_TEMPLATES,
    *(
        template._replace(text=f"{prefix} {template.text}")
        for template in _LICENSE_NAME_TEMPLATES
        for prefix in _NOTICE_PREFIXES
    ),
    *(
        LicenseTemplate(
            spdx_id, f"SPDX {spdx_id}", f"SPDX-License-Identifier: {spdx_id}"
        )
        for spdx_id in dict.fromkeys(
            template.license for template in _LICENSE_NAME_TEMPLATES
        )
    ),
)
