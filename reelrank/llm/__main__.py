"""Run a corpus job from the command line: ``python -m reelrank.llm <job> --input <folder>``."""

import argparse
import inspect
from collections.abc import Sequence

from reelrank.llm import jobs
from reelrank.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.derive_warc_files,
        jobs.score_toxicity,
        jobs.identify_languages,
        jobs.group_near_duplicates,
        jobs.dedup_embeddings,
        jobs.nearest_embeddings,
        jobs.format_chats,
        jobs.byte_bpe_round_trip,
        jobs.plan_sequences,
        jobs.export_token_stream,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    summaries = (
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="reelrank.llm",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("--input", required=True, help="input folder")
    parser.add_argument(
        "--output", help="new folder for the files of a job that writes any"
    )
    parser.add_argument(
        "--result",
        help="new folder for the returned table; without it, its first rows are printed",
    )
    parser.add_argument(
        "--tokenizers",
        help="folder of the tokenizer files; by default the one in TOKENIZER_DIR",
    )
    args = parser.parse_args(argv)

    job = JOBS[args.job]
    optional_kwargs = {"output_dir": args.output, "tokenizer_dir": args.tokenizers}
    job_kwargs = {
        name: value
        for name, value in optional_kwargs.items()
        if name in inspect.signature(job).parameters
    }
    try:
        result = job(build_session(f"reelrank {args.job}"), args.input, **job_kwargs)
    except FileNotFoundError as error:
        parser.error(str(error))
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
