"""S3 bucket access configuration: endpoint, credentials and requester-pays.

The session's Hadoop configuration is the single source of truth, whether it comes from cluster
config files, ``spark.hadoop.*`` or a :class:`BucketAccess`. It is mapped to PyArrow options for
tasks that open files through PyArrow. If a setting has no PyArrow equivalent, as with
requester-pays, files are listed and read through Hadoop instead.
"""

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from urllib.parse import urlsplit

S3_SCHEMES = ("s3", "s3a")
S3_PREFIX = "fs.s3a."

# Maps each BucketAccess field to its Hadoop S3A config key.
_S3A_CONFIG_KEYS = {
    "endpoint": "endpoint",
    "region": "endpoint.region",
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
    "path_style": "path.style.access",
    "requester_pays": "requester.pays.enabled",
}
# Other S3A config keys that affect access but are not mapped to PyArrow options.
_UNSUPPORTED_CONFIG_KEYS = (
    "accesspoint.arn",
    "assumed.role.arn",
    "delegation.token.binding",
    "encryption.key",
    "proxy.host",
    "security.credential.provider.path",
    "signing-algorithm",
)
_ANONYMOUS_PROVIDER = "AnonymousAWSCredentialsProvider"
# Providers that use the same credential sources as PyArrow.
_COMMON_PROVIDERS = {
    "SimpleAWSCredentialsProvider",
    "TemporaryAWSCredentialsProvider",
    "EnvironmentVariableCredentialsProvider",
    "IAMInstanceCredentialsProvider",
    "DefaultCredentialsProvider",
}


@dataclass(frozen=True)
class BucketAccess:
    """Per-bucket config overrides. Unset fields fall back to the session configuration."""

    endpoint: str | None = None
    region: str | None = None
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)
    session_token: str | None = field(default=None, repr=False)
    path_style: bool | None = None
    requester_pays: bool | None = None

    def __post_init__(self):
        if (self.access_key is None) != (self.secret_key is None):
            raise ValueError("An access key and a secret key go together")

    def settings(self, path: str) -> dict[str, str]:
        """Return session settings scoped to the bucket in ``path``.

        Hadoop caches its first connection to a bucket, so apply these before accessing it.
        """
        overrides = {
            name: value for name, value in asdict(self).items() if value is not None
        }
        if self.access_key is not None:
            # Do not inherit a session token issued for different credentials.
            overrides.setdefault("session_token", "")
        prefix = f"{S3_PREFIX}bucket.{urlsplit(path).netloc}."
        return {
            prefix
            + _S3A_CONFIG_KEYS[name]: (
                str(value).lower() if isinstance(value, bool) else value
            )
            for name, value in overrides.items()
        }


class BucketSettings:
    """Effective settings for a bucket, resolved from the session settings under ``S3_PREFIX``."""

    def __init__(self, settings: Mapping[str, str], bucket: str):
        prefix = f"bucket.{bucket}."
        overrides = {
            k.removeprefix(prefix): v
            for k, v in settings.items()
            if k.startswith(prefix)
        }
        self._values = {
            name: value.strip() for name, value in {**settings, **overrides}.items()
        }
        provider_classes = (
            self._values.get("aws.credentials.provider", "").replace(",", " ").split()
        )
        self._providers = {name.rpartition(".")[2] for name in provider_classes}

    def needs_hadoop(self) -> bool:
        """Return whether access depends on a setting that :meth:`arrow_options` does not support."""
        return (
            self._is("requester.pays.enabled", "true")
            or any(map(self._values.get, _UNSUPPORTED_CONFIG_KEYS))
            or not (
                self._providers <= _COMMON_PROVIDERS
                or self._providers == {_ANONYMOUS_PROVIDER}
            )
        )

    def arrow_options(self) -> dict:
        """Return keyword arguments for ``pyarrow.fs.S3FileSystem``."""
        is_anonymous = self._providers == {_ANONYMOUS_PROVIDER}
        credential_fields = (
            () if is_anonymous else ("access_key", "secret_key", "session_token")
        )
        options = {
            **{
                name: self._values.get(_S3A_CONFIG_KEYS[name])
                for name in ("region", *credential_fields)
            },
            "anonymous": is_anonymous,
            "endpoint_override": self._values.get("endpoint"),
            "scheme": (
                "http" if self._is("connection.ssl.enabled", "false") else "https"
            ),
            "force_virtual_addressing": not self._is("path.style.access", "true"),
        }
        return {name: value for name, value in options.items() if value}

    def _is(self, key: str, expected: str) -> bool:
        return self._values.get(key, "").lower() == expected
