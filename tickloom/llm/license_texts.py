"""Text templates for detecting public licenses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A text template and its license label.

    A phrase must match word for word. A `notice` also matches when modified, truncated or interrupted by other
    text. Occurrences of `base` phrases are also counted separately.
    """

    label: str
    text: str
    notice: bool = False
    base: bool = False


# Short phrases that identify a license by name.
PHRASES = (
    LicenseTemplate("mit", "under the MIT license", base=True),
    LicenseTemplate("apache-2", "Apache License, Version 2", base=True),
    LicenseTemplate("cc-by-nc", "CC BY-NC", base=True),
    LicenseTemplate("agpl-3", "GNU Affero General Public License, version 3"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate("bsd", "SPDX-License-Identifier: BSD"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate("gpl-2", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-2", "SPDX-License-Identifier: GPL-2.0"),
    LicenseTemplate("gpl-3", "GNU General Public License, version 3"),
    LicenseTemplate("gpl-3", "SPDX-License-Identifier: GPL-3.0"),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate("mpl-2", "Mozilla Public License, version 2"),
)

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the
    {name} as published by the Free Software Foundation, either version {version} of the License, or (at your
    option) any later version."""

# Standard permission notices that the licenses ask users to include in their files.
NOTICES = tuple(
    LicenseTemplate(label, text, notice=True)
    for label, text in {
        "agpl-3": _GNU_NOTICE.format(
            name="GNU Affero General Public License", version=3
        ),
        "apache-2": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
            except in compliance with the License. You may obtain a copy of the License at
            http://www.apache.org/licenses/LICENSE-2.0""",
        "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted
            provided that the following conditions are met: Redistributions of source code must retain the above
            copyright notice, this list of conditions and the following disclaimer.""",
        "gpl-2": _GNU_NOTICE.format(name="GNU General Public License", version=2),
        "gpl-3": _GNU_NOTICE.format(name="GNU General Public License", version=3),
        "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
            fee is hereby granted, provided that the above copyright notice and this permission notice appear in
            all copies.""",
        "lgpl": _GNU_NOTICE.format(name="GNU Lesser General Public License", version=3),
        "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
            associated documentation files (the "Software"), to deal in the Software without restriction, including
            without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
            copies of the Software""",
        "mpl-2": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
            of the MPL was not distributed with this file, You can obtain one at""",
        "unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to
            copy, modify, publish, use, compile, sell, or distribute this software""",
    }.items()
)

TEMPLATES = PHRASES + NOTICES
