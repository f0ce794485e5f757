"""Training templates for the license classifier: each family's common names and standard notices."""

from typing import NamedTuple


class LicenseFamily(NamedTuple):
    """A license family. ``names`` are substituted into :data:`STATEMENT_TEMPLATES`; ``notices`` are used verbatim."""

    names: tuple[str, ...]
    notices: tuple[str, ...] = ()


# Common license statements, with a placeholder for the license name.
STATEMENT_TEMPLATES = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "This work is licensed under a {}.",
    "This project is distributed under the terms of the {}.",
    "Text is available under the {}; additional terms may apply.",
    "Use of this source code is governed by the {} that can be found in the LICENSE file.",
    "License: {}",
    "SPDX-License-Identifier: {}",
)


def _build_creative_commons_family(code: str, title: str) -> LicenseFamily:
    short_names = (f"CC {code}", f"CC {code} 3.0", f"CC {code} 4.0")
    editions = ("License", "3.0 Unported License", "4.0 International License")
    return LicenseFamily(
        (*short_names, *(f"Creative Commons {title} {edition}" for edition in editions))
    )


def _build_gnu_family(code: str, title: str, *versions: str) -> LicenseFamily:
    versioned_names = (
        f"GNU {title}, version {version.removesuffix('.0')}" for version in versions
    )
    short_names = (
        name
        for version in versions
        for name in (f"{code}-{version}", f"{code}v{version.removesuffix('.0')}")
    )
    notice = (
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {title} "
        "as published by the Free Software Foundation"
    )
    return LicenseFamily(
        (f"GNU {title}", f"GNU {code}", *versioned_names, *short_names), (notice,)
    )


# Public names and standard notices of well-known licenses, by family.
LICENSE_FAMILIES = {
    "AGPL": _build_gnu_family("AGPL", "Affero General Public License", "3.0"),
    "Apache": LicenseFamily(
        (
            "Apache License",
            "Apache License, Version 2.0",
            "Apache License 2.0",
            "Apache-2.0",
            "Apache 2.0 license",
        ),
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
            "compliance with the License.",
        ),
    ),
    "BSD": LicenseFamily(
        (
            "BSD License",
            "BSD-style license",
            "BSD-2-Clause",
            "BSD-3-Clause",
            "3-Clause BSD License",
            "New BSD License",
        ),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met:",
        ),
    ),
    "CC-BY": _build_creative_commons_family("BY", "Attribution"),
    "CC-BY-NC": _build_creative_commons_family("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-ND": _build_creative_commons_family(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC-BY-NC-SA": _build_creative_commons_family(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-ND": _build_creative_commons_family("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-SA": _build_creative_commons_family("BY-SA", "Attribution-ShareAlike"),
    "GPL": _build_gnu_family("GPL", "General Public License", "2.0", "3.0"),
    "LGPL": _build_gnu_family("LGPL", "Lesser General Public License", "2.1", "3.0"),
    "MIT": LicenseFamily(
        ("MIT", "MIT License", "MIT License (MIT)", "Expat License"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction',
        ),
    ),
    "MPL": LicenseFamily(
        (
            "Mozilla Public License",
            "Mozilla Public License, version 2.0",
            "MPL-2.0",
            "MPL-1.1",
        ),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
    ),
    "proprietary": LicenseFamily(
        (),
        (
            "All rights reserved.",
            "Copyright (c). All rights reserved.",
            "Proprietary and confidential. Unauthorized copying of this file is strictly prohibited.",
            "No part of this publication may be reproduced without prior written permission.",
        ),
    ),
    "public-domain": LicenseFamily(
        ("CC0", "CC0 1.0 Universal", "Unlicense", "Creative Commons Zero license"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work has been dedicated to the public domain.",
        ),
    ),
}

# Licenses outside LICENSE_FAMILIES, used to train and calibrate the "unknown" class.
OTHER_LICENSE_NAMES = (
    "Academic Free License 3.0",
    "Artistic License 2.0",
    "Boost Software License, Version 1.0",
    "Business Source License 1.1",
    "Common Development and Distribution License",
    "Eclipse Public License, version 2.0",
    "Educational Community License, Version 2.0",
    "European Union Public License",
    "Free Art License",
    "GNU Free Documentation License, version 1.3",
    "ISC License",
    "LaTeX Project Public License",
    "Open Database License",
    "Open Government License, version 3",
    "Open Software License 3.0",
    "Python Software Foundation License",
    "Server Side Public License",
    "SIL Open Font License",
    "Universal Permissive License",
    "zlib License",
)
