"""Notice templates used for licence detection."""

from dataclasses import dataclass

# Ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "restricted",
    "proprietary",
)


@dataclass(frozen=True)
class License:
    """A licence's SPDX identifier, category (one of ``LICENSE_CATEGORIES``) and notice templates."""

    name: str
    terms: str
    notices: tuple[str, ...]


def _make_gnu_license(code: str, title: str, version: str) -> License:
    full_version = version if "." in version else f"{version}.0"
    notices = (
        f"{title}, version {version}",
        f"{title} v{version}",
        f"SPDX-License-Identifier: {code}-{full_version}",
        f"{title} as published by the Free Software Foundation, either version {version} of the License",
    )
    return License(f"{code}-{full_version}", "copyleft", notices)


def _make_creative_commons_license(
    code: str, title: str, category: str, version: str
) -> License:
    notices = (
        f"CC {code} {version}",
        f"Creative Commons {title} {version}",
        f"creativecommons.org/licenses/{code}/{version}",
    )
    return License(f"CC-{code}-{version}", category, notices)


_CREATIVE_COMMONS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)

# Standard notices for common licences, plus distinctive sentences from the published licence texts.
LICENSES = (
    License(
        "MIT",
        "permissive",
        (
            "under the MIT License",
            "The MIT License (MIT)",
            "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction',
        ),
    ),
    License(
        "Apache-2.0",
        "permissive",
        ("Apache License, Version 2.0", "SPDX-License-Identifier: Apache-2.0"),
    ),
    License(
        "BSD-2-Clause",
        "permissive",
        (
            "SPDX-License-Identifier: BSD-2-Clause",
            "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met",
        ),
    ),
    License(
        "BSD-3-Clause",
        "permissive",
        (
            "SPDX-License-Identifier: BSD-3-Clause",
            "nor the names of its contributors may be used to endorse or promote products derived from this "
            "software without specific prior written permission",
        ),
    ),
    License(
        "ISC",
        "permissive",
        (
            "SPDX-License-Identifier: ISC",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted, provided that the above copyright notice",
        ),
    ),
    License(
        "MPL-2.0",
        "copyleft",
        ("Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"),
    ),
    _make_gnu_license("GPL", "GNU General Public License", "2"),
    _make_gnu_license("GPL", "GNU General Public License", "3"),
    _make_gnu_license("LGPL", "GNU Lesser General Public License", "2.1"),
    _make_gnu_license("LGPL", "GNU Lesser General Public License", "3"),
    _make_gnu_license("AGPL", "GNU Affero General Public License", "3"),
    *(
        _make_creative_commons_license(*variant, version)
        for variant in _CREATIVE_COMMONS
        for version in ("3.0", "4.0")
    ),
    License(
        "CC0-1.0",
        "public_domain",
        ("CC0 1.0", "creativecommons.org/publicdomain/zero/1.0"),
    ),
    License(
        "Unlicense",
        "public_domain",
        ("This is free and unencumbered software released into the public domain",),
    ),
    License("LicenseRef-All-Rights-Reserved", "proprietary", ("All rights reserved",)),
)
